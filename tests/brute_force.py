"""Brute-force Python reference implementations for results that cannot be expressed in SQL."""

import re

import numpy as np

UTF8_BOM = b"\xef\xbb\xbf"
ENTRY_PATTERN = re.compile(
    r'"(.+?)"\s+\(([0-9]{4})\)(?:\s+\{(.+?)\})?\s+([0-9]{4}(?:-\?{4})?)', re.DOTALL
)
EPISODE_PATTERN = re.compile(r"(.+?)\s+\(#([0-9]+\.[0-9]+)\)", re.DOTALL)


def charset_report(content: bytes) -> tuple:
    lines = content.removeprefix(UTF8_BOM).splitlines()
    utf8_flags = [
        line.decode(errors="replace").encode() == line
        for line in lines
        if not line.isascii()
    ]
    fallback = "iso-8859-1" if utf8_flags else "ascii"
    encoding = (
        "utf-8"
        if content.startswith(UTF8_BOM) or 2 * sum(utf8_flags) > len(utf8_flags)
        else fallback
    )
    return (
        encoding,
        len(lines),
        len(utf8_flags),
        sum(utf8_flags),
        sum(utf8_flags) / len(utf8_flags) if utf8_flags else None,
    )


def decode_lines(content: bytes) -> list[str]:
    encoding = charset_report(content)[0]
    return [
        line.decode(encoding, "replace")
        for line in content.removeprefix(UTF8_BOM).splitlines()
    ]


def parse_entry_fields(line: str) -> tuple | None:
    """Parse a line into (title, year, trailing year, episode title, episode number), or None if it does not match."""
    if not (entry := ENTRY_PATTERN.fullmatch(line.strip())):
        return None
    episode = EPISODE_PATTERN.match(entry[3] or "")
    return (
        entry[1],
        int(entry[2]),
        entry[4],
        *(episode.groups() if episode else (None, None)),
    )


def parse_numbered_entries(contents: list[bytes]) -> list[tuple]:
    entries = list(
        filter(
            None,
            (
                parse_entry_fields(line)
                for content in contents
                for line in decode_lines(content)
            ),
        )
    )
    running_episode_counts = np.cumsum(
        [entry[4] is not None for entry in entries]
    ).tolist()
    return [
        (entry_no, *entry[:3], entry[4] and episode_count, *entry[3:])
        for entry_no, (entry, episode_count) in enumerate(
            zip(entries, running_episode_counts), 1
        )
    ]


def input_vector(row: dict, input_cols) -> np.ndarray | None:
    def numeric_or_zero(value):
        return (
            value
            if not isinstance(value, str) or re.fullmatch(r"[0-9]+(\.[0-9]+)?", value)
            else 0
        )

    values = [row[name] for name in input_cols]
    return (
        None
        if None in values
        else np.array([float(numeric_or_zero(value)) for value in values])
    )


def predict_rows(model: dict, rows: list[dict]) -> list[float | None]:
    """Score rows one at a time using ``model``, a record from a models table."""
    layers = [
        {name: np.array(value) for name, value in layer.items()}
        for layer in model["layers"]
    ]

    def predict(x):
        for layer in layers:
            if layer["kind"] == "dense":
                x = layer["bias"] + (x[:, None] * layer["kernel"]).sum(0)
                x = np.where(x < 0, 0, x) if layer["activation"] == "relu" else x
            elif layer["kind"] == "batch_norm":
                normalized = (x - layer["moving_mean"]) / (
                    layer["moving_variance"] + 0.001
                ) ** 0.5
                x = layer["gamma"] * normalized + layer["beta"]
        return x.item()

    vectors = (input_vector(row, model["inputs"]) for row in rows)
    return [None if x is None else predict(x) for x in vectors]


def summary_stats(values) -> tuple:
    """Return the mean, sample standard deviation, minimum, quartiles and maximum."""
    if not len(values):
        return (None,) * 7
    stddev = float(np.std(values, ddof=1)) if len(values) > 1 else None
    return (
        float(np.mean(values)),
        stddev,
        *np.quantile(values, [0, 0.25, 0.5, 0.75, 1]).tolist(),
    )


def split_sizes(row_count: int) -> dict[str, int]:
    test_size = -(-row_count // 5)
    validation_size = -(-(row_count - test_size) // 5)
    return {
        "train": row_count - test_size - validation_size,
        "validation": validation_size,
        "test": test_size,
    }
