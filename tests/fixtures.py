"""Small listing tables built by the tests; all names and values are made up."""

from __future__ import annotations

from marketlens.schema import RAW_COLUMNS

# Twelve raw rows with answers worked out by hand.  "Beta " has a trailing
# space; the last row lost a field, so its values sit one column to the left.
HAND_ROWS = [
    ("Alpha", "GAME", "4.5", "100", "10M", "1,000,000,000+", "Free", "0", "Everyone", "Arcade", "January 7, 2018", "1.0", "4.1"),
    ("Alpha", "GAME", "4.5", "100", "10M", "1,000,000,000+", "Free", "0", "Everyone", "Arcade", "January 7, 2018", "1.0", "4.1"),
    ("Alpha", "FAMILY", "4.5", "110", "12M", "1,000,000,000+", "Free", "0", "Everyone 10+", "Arcade", "March 15, 2018", "1.1", "4.1"),
    ("Beta", "TOOLS", "4.0", "20", "512k", "5,000+", "Paid", "$1.00", "Teen", "Tools", "May 1, 2017", "2.0", "5.0"),
    ("Gamma, Pro", "TOOLS", "3.5", "30", "1.5M", "5,000+", "Paid", "$3.00", "Teen", "Tools", "June 30, 2017", "3.0", "5.0"),
    ("Délta", "FAMILY", "4.2", "40", "2M", "10,000+", "Free", "0", "Everyone", "Puzzle;Creativity", "July 4, 2017", "1.0", "4.4"),
    ("Epsilon", "TOOLS", "3.0", "5", "100k", "100+", "Free", "0", "Everyone", "Tools", "August 9, 2013", None, "2.3"),
    ("Beta ", "TOOLS", "4.0", "1", "512k", "0+", "Free", "0", "Teen", "Tools", "May 2, 2016", "1.0", "5.0"),
    ("NoRating", "TOOLS", "NaN", "0", "1M", "10+", "Free", "0", "Teen", "Tools", "May 3, 2018", "1.0", "5.0"),
    ("NoSize", "TOOLS", "4.1", "9", "Varies with device", "10+", "Free", "0", "Teen", "Tools", "May 4, 2018", "1.0", "5.0"),
    ("NoReviews", "TOOLS", "4.1", None, "1M", "10+", "Free", "0", "Teen", "Tools", "May 5, 2018", "1.0", "5.0"),
    ("Shifted", "2.5", "12", "3.0M", "500+", "Free", "0", "Teen", None, "May 6, 2018", "1.0", "5.0", None),
]

# Known junk values per raw column, as in the junk list shipped with exports.
JUNK_ROWS = [
    ("rating", "NaN", False),
    ("rating", "navigation", False),
    ("rating", "Body", False),
    ("reviews", 'weight lose)"', False),
    ("reviews", "3.0M", False),
    ("size", "Varies with device", False),
    ("size", "Varies with devic", False),
    ("size", "MAPS_OR_NAVIGATION", False),
    ("size", "MAPS_AND_NAVIGATION", False),
    ("installs", "Free", False),
    ("installs", "4.2", False),
    ("installs", "4.4", False),
    ("type", "0", False),
    ("type", "102248", False),
    ("type", "NaN", False),
    ("type", "2509", False),
    ("price", "5.0M", False),
    ("price", "Varies with device", False),
    ("content_rating", "5,000,000+", False),
    ("content_rating", "1,000,000+", False),
    ("content_rating", "null", True),
]


def raw_frame(spark, rows):
    from marketlens.schema import RAW_SCHEMA

    return spark.createDataFrame(rows, RAW_SCHEMA)


def junk_frame(spark, rows=None):
    from marketlens.schema import JUNK_SCHEMA

    return spark.createDataFrame(rows or JUNK_ROWS, JUNK_SCHEMA)


def row_with(**values):
    """One raw row with every column set to a plain valid value, overridden by ``values``."""
    base = dict(
        app="Sample",
        store_category="TOOLS",
        rating="4.0",
        reviews="10",
        size="1M",
        installs="10+",
        type="Free",
        price="0",
        content_rating="Teen",
        genres="Tools",
        last_updated="May 1, 2018",
        current_ver="1.0",
        android_ver="4.1 and up",
    )
    base.update(values)
    return tuple(base[c] for c in RAW_COLUMNS)
