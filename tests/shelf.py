"""A synthetic book catalogue small enough to verify expected results by hand."""

BOOK_ROWS = [
    (1, "0000000001", "Alpha", "Ann", "1999", "P1", "m1", "l1"),
    (2, "000000002X", "Alpha", None, "2001", "P2", "m2", "l2"),
    (3, "0000000003", "Alpha", "Ann", "2003", "P3", "m3", "l3"),
    (4, "0000000004", "Beta", "Bo", "1990", "P1", "m4", "l4"),
    (5, "0000000005", "Gamma", "Cy", "0", "P2", "m5", "l5"),
    (6, "0000000006", "Delta", "Di", "n.d.", "P3", "m6", "l6"),
    (7, "0000000007", "Epsilon", "Ed", "2005", "P1", "m7", "l7"),
    (8, "0000000008", None, "Flo", "2000", "P2", "m8", "l8"),
    (9, "0000000009", "Rare", "Gus", "2002", "P3", "m9", "l9"),
    (10, "0000000010", "Unrated", "Hal", "2004", "P1", "m10", "l10"),
]

READER_ROWS = [
    (1, 10),
    (2, 20.5),
    (3, 30),
    (4, None),
    (5, 101),
    (6, 9),
    (7, 100),
    (8, 58),
]

RATING_ROWS = [
    *[
        (1, "0000000001", 0),
        (1, "000000002X", 2),
        (1, "0000000003", 4),
        (2, "000000002X", 4),
    ],
    *[(1, "0000000004", 6), (2, "0000000004", 8)],
    *[(2, "0000000005", 3), (3, "0000000005", 4)],
    *[(1, "0000000006", 4), (3, "0000000006", 3)],
    *[(4, "0000000007", 5), (9, "0000000007", 10)],
    *[(5, "0000000008", 7), (3, "0000000009", 10), (5, "9999999999", 9)],
]

# With a minimum of two ratings: Alpha's rating vector is (3, 4), Beta's is parallel, and Epsilon shares no readers.
ALPHA_NEIGHBOURS = [
    (1, "Beta", 0.0),
    (2, "Delta", 0.52),
    (3, "Gamma", 0.52),
    (4, "Epsilon", 1.0),
]
