"""A synthetic listing with one line per grammar case, and its manually derived expected entries."""

from reelmill import schemas
from tests.support import create_df

LINES = [
    "CRC: 0x00000000",
    '"Harbor" (2001)\t2001-????',
    '"Harbor" (2001) {Pilot (#1.1)}\t2001',
    '"Harbor" (2001) {Ebb, "Flow" (#1.10)}\t2003',
    '"Harbor" (2001) {(#2.1)}\t2004',
    '"Harbor" (2001) {(2004-05-06)}\t2004',
    '\t"Café Nord" (1998) {Pilot (#1.1)} {{SUSPENDED}}\t1999\t',
    '"Quarry" (1990)\t1990-1994',
    '"Quarry" (1990)\t',
    '"Quarry" (1990) {Dust (#1.2)}\t????',
    '"Quarry" (1990/I)\t1990',
    "Plain Film (1985)\t1985",
]
ENTRIES = [
    (1, "Harbor", 2001, "2001-????", None, None, None),
    (2, "Harbor", 2001, "2001", 1, "Pilot", "1.1"),
    (3, "Harbor", 2001, "2003", 2, 'Ebb, "Flow"', "1.10"),
    (4, "Harbor", 2001, "2004", None, None, None),
    (5, "Harbor", 2001, "2004", None, None, None),
    (6, "Café Nord", 1998, "1999", 3, "Pilot", "1.1"),
]


def create_lines_df(spark, lines):
    return create_df(
        spark,
        [(line_number, "feed", line) for line_number, line in enumerate(lines, 1)],
        schemas.LISTING_LINES,
    )
