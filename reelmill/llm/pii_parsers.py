"""Parsers that expand an anchor match into PII spans.

Each parser takes the ASCII-lowercased text, ``floor`` (the lowest offset it may expand to), and the anchor's ``start``
and ``end``. It returns None if there is no candidate, and otherwise the candidate's end offset and its valid spans.
"""

import ipaddress
import re
import string
from collections.abc import Iterator

Span = tuple[str, int, int]
Candidate = tuple[int, list[Span]] | None

CARD_DIGITS = range(14, 20)
PHONE_DIGITS = range(10, 16)

_LOCAL_PART_CHARS = string.ascii_lowercase + string.digits + "._%+-"
_NUMBER = re.compile(r"[0-9]+")
_DOMAIN = re.compile(r"[a-z0-9-]+(?:\.[a-z0-9-]+)+")
_OBFUSCATED_DOMAIN = re.compile(r" ?[a-z0-9-]+(?:(?:\.| ?[\[(]dot[\])] ?)[a-z0-9-]+)+")
_DOTTED_QUAD = re.compile(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_IPV6_CANDIDATE = re.compile(r"[0-9a-f:]*[0-9a-f]")
_DIGIT_RUN = re.compile(r"[0-9]+(?:[ -][0-9]+)*")
# A card number, either unseparated or grouped 4-4-4-4 or 4-6-5, whose first digit belongs to a card network.
_FORMATTED_CARD = re.compile(
    r"(?<![0-9])(?=([2-6][0-9]{3}(?:[0-9]{10,15}|(?:[ -][0-9]{4}){3}|[ -][0-9]{6}[ -][0-9]{5}))(?![0-9]))"
)
_PHONE_RUN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LABEL = r"(?: (?:number|no|nr|id))?[ .:#=]{1,4}"
_LABELED_PHONE = re.compile(_LABEL + r"(\(?[0-9][ ().0-9-]{5,22}[0-9])(?![0-9])")
_LABELED_ACCOUNT = re.compile(
    _LABEL + r"([a-z]{0,2}[0-9](?:[ -]?[0-9]){5,25})(?![a-z0-9])"
)
_IBAN = re.compile(
    r"(?<![a-z0-9])[a-z]{2}[0-9]{2}(?: ?[a-z0-9]{4}){2,7}(?: ?[a-z0-9]{1,4})?(?![a-z0-9])"
)
_USER_AND_PASSWORD = re.compile(r"[^\s/?#@:]{0,256}:[^\s/?#@]{1,256}(?=@)")
_SECRET_ASSIGNMENT = re.compile(
    r"""["']?[ \t]{0,4}[:=][ \t]{0,4}(?:(["'])([^\s"']{6,4096})\1|([^\s"',;&]{8,4096}))"""
)
_API_KEY = re.compile(r"[a-z0-9_-]{16,}(?:\.[a-z0-9_-]{8,})*")


def email(text: str, floor: int, start: int, end: int) -> Candidate:
    local_start = _expand_left(text, floor, start, _LOCAL_PART_CHARS)
    if local_start < start and (domain := _DOMAIN.match(text, end)):
        return domain.end(), [("email", local_start, domain.end())]
    return None


def spelled_email(text: str, floor: int, start: int, end: int) -> Candidate:
    start -= text.endswith(" ", floor, start)
    local_start = _expand_left(text, floor, start, _LOCAL_PART_CHARS)
    if local_start < start and (domain := _OBFUSCATED_DOMAIN.match(text, end)):
        return domain.end(), [("mailbox", local_start, domain.end())]
    return None


def ipv4_address(text: str, floor: int, start: int, end: int) -> Candidate:
    if not (
        match := _DOTTED_QUAD.match(
            text, _expand_left(text, floor, start, string.digits)
        )
    ):
        return None
    octets = [octet.lstrip("0") or "0" for octet in match.groups()]
    is_valid = all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
    return match.end(), [("ip", *match.span())] if is_valid else []


def ipv6_address(text: str, floor: int, start: int, end: int) -> Candidate:
    """Parse an IPv6 address. Require at least three groups to avoid matching identifiers such as ``face::add``."""
    span_start, span_end = _IPV6_CANDIDATE.match(
        text, _expand_left(text, floor, start, string.hexdigits + ":")
    ).span()
    groups = [group for group in text[span_start:span_end].split(":") if group]
    if (
        len(groups) < 3
        or not _starts_word(text, span_start)
        or text[span_end : span_end + 1].isalnum()
    ):
        return span_end, []
    try:
        ipaddress.IPv6Address(text[span_start:span_end])
    except ValueError:
        return span_end, []
    return span_end, [("address", span_start, span_end)]


def card(text: str, floor: int, start: int, end: int) -> Candidate:
    run = _DIGIT_RUN.match(text, start)
    return run.end(), (
        [("card", *run.span())]
        if _is_valid_card_number(run[0])
        else list(_find_card_spans(text, *run.span()))
    )


def _find_card_spans(text: str, start: int, end: int) -> Iterator[Span]:
    for match in _FORMATTED_CARD.finditer(text, start, end):
        if (
            match.start() >= start
            and not _is_fraction(text, match.start())
            and _is_valid_card_number(match[1])
        ):
            yield "account", *match.span(1)
            start = match.end(1)


def phone(text: str, floor: int, start: int, end: int) -> Candidate:
    if not (run := _PHONE_RUN.match(text, start)):
        return None
    if len(_extract_digits(run[0])) in PHONE_DIGITS:
        return run.end(), [("phone", *run.span())]
    num_digits = 0
    for group in _NUMBER.finditer(text, *run.span()):
        num_digits += len(group[0])
        if num_digits in PHONE_DIGITS and text.startswith((" ", ". "), group.end()):
            return run.end(), [("telephone", start, group.end())]
    return run.end(), []


def cued_phone(text: str, floor: int, start: int, end: int) -> Candidate:
    if _starts_word(text, start) and (number := _LABELED_PHONE.match(text, end)):
        return number.end(), (
            [("telephone", *number.span(1))]
            if 7 <= len(_extract_digits(number[1])) <= 15
            else []
        )
    return None


def cued_account(text: str, floor: int, start: int, end: int) -> Candidate:
    if _starts_word(text, start) and (number := _LABELED_ACCOUNT.match(text, end)):
        return number.end(), [("account", *number.span(1))]
    return None


def iban(text: str, floor: int, start: int, end: int) -> Candidate:
    """Parse an IBAN anchored at its first check digit.

    Short trailing words can match as IBAN groups, so groups are dropped from the end until the checksum passes.
    """
    if start - 2 < floor or not (match := _IBAN.match(text, start - 2)):
        return None
    raw_iban = match[0]
    while len(compact := raw_iban.replace(" ", "")) >= 15:
        if (
            int(
                "".join(
                    str(int(character, 36)) for character in compact[4:] + compact[:4]
                )
            )
            % 97
            == 1
        ):
            return match.start() + len(raw_iban), [
                ("account", match.start(), match.start() + len(raw_iban))
            ]
        raw_iban = raw_iban.rpartition(" ")[0]
    return None


def url_login(text: str, floor: int, start: int, end: int) -> Candidate:
    credentials = _USER_AND_PASSWORD.match(text, end)
    return (
        (credentials.end(), [("login", *credentials.span())]) if credentials else None
    )


def assigned_secret(text: str, floor: int, start: int, end: int) -> Candidate:
    """Parse a secret assignment. An unquoted value must contain a digit, since it is otherwise likely to be prose."""
    if not (value := _SECRET_ASSIGNMENT.match(text, end)):
        return None
    return value.end(), (
        [("secret", *value.span(value.lastindex))]
        if value[1] or _extract_digits(value[3])
        else []
    )


def prefixed_secret(text: str, floor: int, start: int, end: int) -> Candidate:
    if _starts_word(text, start) and (key := _API_KEY.match(text, end)):
        return key.end(), (
            [("secret", start, key.end())] if _extract_digits(key[0]) else []
        )
    return None


def _expand_left(text: str, floor: int, position: int, allowed_chars: str) -> int:
    while position > floor and text[position - 1] in allowed_chars:
        position -= 1
    return position


def _starts_word(text: str, position: int) -> bool:
    return position == 0 or not text[position - 1].isalnum()


def _is_fraction(text: str, position: int) -> bool:
    return (
        position >= 2
        and text[position - 1] == "."
        and text[position - 2] in string.digits
    )


def _extract_digits(text: str) -> str:
    return "".join(_NUMBER.findall(text))


def _is_valid_card_number(text: str) -> bool:
    digits = _extract_digits(text)
    if len(digits) not in CARD_DIGITS:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


# Maps each parser to the lowercase anchors that trigger it.
ANCHORS = {
    email: ["@"],
    spelled_email: ["[at]", "(at)"],
    ipv4_address: [f".{digit}" for digit in string.digits],
    ipv6_address: [f":{digit}" for digit in "0123456789abcdef"],
    card: list(string.digits),
    iban: list(string.digits),
    phone: ["+"],
    cued_phone: ["tel", "telephone", "phone", "mobile", "fax"],
    cued_account: ["account", "acct", "routing", "ssn", "social security", "passport"],
    url_login: ["://"],
    assigned_secret: [
        "token",
        "secret",
        "password",
        "passwd",
        "api_key",
        "api-key",
        "apikey",
        "access_key",
    ],
    prefixed_secret: [
        "bearer ",
        "akia",
        "ghp_",
        "github_pat_",
        "sk_live_",
        "xoxb-",
        "xoxp-",
    ],
}
