"""DuckDB reference implementations of the corpus queries expressible in SQL, used to cross-check results in tests."""

import re

from reelmill.llm.queries import SITE_RULES
from reelmill.llm.url_rules import UNWANTED_PATTERNS

EXACT_COPIES = """
    SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size, doc_id = keep_id AS kept,
           sha256(coalesce(text, '')) AS text_sha256
    FROM documents
    WINDOW same AS (PARTITION BY coalesce(text, ''))"""


def _pattern_to_regex(pattern: str) -> str:
    body = "(^|$|[^a-z0-9])".join(map(re.escape, pattern.removeprefix("||").split("^")))
    return r"^([^/?#]*\.)?" * pattern.startswith("||") + body


_SITES = ", ".join(f"('{rule}', '{verdict}')" for rule, verdict in SITE_RULES.items())
_PATTERNS = ", ".join(
    f"('{pattern}', '{_pattern_to_regex(pattern)}')" for pattern in UNWANTED_PATTERNS
)

URL_VERDICTS = f"""
    WITH sites(rule, verdict) AS (VALUES {_SITES}),
    patterns(pattern, expression) AS (VALUES {_PATTERNS}),
    parsed AS (
        SELECT page_id, regexp_extract(coalesce(url, ''), '(?s)://(.*)', 1) AS rest,
               translate(regexp_extract(rest, '^[^/?#]*'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
                   AS host,
               regexp_extract(rest, '^[^/?#]*([^?#]*)', 1) AS path
        FROM pages
    )
    SELECT page_id, host, path, max_by(rule, length(rule)) AS rule,
           coalesce(max_by(verdict, length(rule)), if(count(pattern) > 0, 'block', 'allow')) AS verdict,
           first(pattern ORDER BY length(pattern) DESC, pattern DESC) AS pattern
    FROM parsed
    LEFT JOIN sites
        ON ends_with('.' || host, '.' || split_part(rule, '/', 1)) AND starts_with(path, regexp_extract(rule, '/.*'))
    LEFT JOIN patterns ON regexp_matches(rest, expression, 'i')
    GROUP BY page_id, host, path"""

CHAT_DIGESTS = r"""
    SELECT conv_id, count(*) AS n_turns,
           sha256(string_agg(who || chr(10) || said || chr(10), '' ORDER BY turn, role, text)) AS turns_sha256,
           sum(length(trained))::BIGINT AS loss_chars,
           sha256(string_agg(trained, '' ORDER BY turn, role, text)) AS loss_sha256,
           sum(length(marked))::BIGINT AS formatted_chars
    FROM (
        SELECT *, coalesce(role, '') AS who, coalesce(text, '') AS said, if(who = 'assistant', said, '') AS trained,
               '<|im_start|>' || who || chr(10) || regexp_replace(said, '<\\*\|', '\0_', 'g') || '<|im_end|>' || chr(10)
                   AS marked
        FROM conversations
    )
    GROUP BY conv_id"""
