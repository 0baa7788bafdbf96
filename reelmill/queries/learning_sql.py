"""DuckDB reference query for the model inputs. Predictions are validated against NumPy instead."""

FEATURES_AND_LABEL = r"""
    SELECT episode_id, features, label, list_count(features) = 9 AS complete
    FROM (
        SELECT episode_id, movie_age AS label, [
            episode_id::DOUBLE, movie_id, release_year_episode,
            CASE WHEN regexp_full_match(episode_number, '[0-9]+(\.[0-9]+)?') THEN episode_number::DOUBLE
                 WHEN episode_number IS NOT NULL THEN 0 END,
            release_year_movie, season, episode, title_freq_enc, episode_title_freq_enc
        ] AS features
        FROM feature_rows
    )"""
