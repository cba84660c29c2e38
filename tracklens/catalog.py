"""Track-catalog preset: column names, schemas, thresholds and fixed word lists.

Operators elsewhere take column names as parameters; this module holds the
values that describe the music-track catalog specifically.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of a raw catalog record, in export order (index column first).
RAW_DATA_COLUMNS = [
    "track_id", "artists", "album_name", "track_name", "popularity", "duration_ms",
    "explicit", "danceability", "energy", "key", "loudness", "mode", "speechiness",
    "acousticness", "instrumentalness", "liveness", "valence", "tempo",
    "time_signature", "track_genre",
]

RAW_TYPES = {
    "row_id": T.LongType(),
    "track_id": T.StringType(),
    "artists": T.StringType(),
    "album_name": T.StringType(),
    "track_name": T.StringType(),
    "popularity": T.IntegerType(),
    "duration_ms": T.LongType(),
    "explicit": T.BooleanType(),
    "danceability": T.DoubleType(),
    "energy": T.DoubleType(),
    "key": T.IntegerType(),
    "loudness": T.DoubleType(),
    "mode": T.IntegerType(),
    "speechiness": T.DoubleType(),
    "acousticness": T.DoubleType(),
    "instrumentalness": T.DoubleType(),
    "liveness": T.DoubleType(),
    "valence": T.DoubleType(),
    "tempo": T.DoubleType(),
    "time_signature": T.IntegerType(),
    "track_genre": T.StringType(),
}

RAW_SCHEMA = T.StructType(
    [T.StructField(c, RAW_TYPES[c], True) for c in ["row_id", *RAW_DATA_COLUMNS]]
)

# Lineage columns that the lake adds to every landed record.
LINEAGE_COLUMNS = ["source_file", "landed_at"]

DOUBLE_COLUMNS = [c for c in RAW_DATA_COLUMNS if isinstance(RAW_TYPES[c], T.DoubleType)]

# The seven audio features that live on a 0-1 scale and are clipped to it.
UNIT_FEATURES = [
    "danceability", "energy", "speechiness", "acousticness",
    "instrumentalness", "liveness", "valence",
]

# Audio features in the order the profile, radar and box views show them.
AUDIO_FEATURES = [
    "danceability", "energy", "valence", "acousticness",
    "speechiness", "instrumentalness", "liveness",
]

# Fields a record must have to be kept.
REQUIRED_COLUMNS = ["track_name", "artists", "track_genre", "popularity"]

POPULARITY_RANGE = (0, 100)
MAX_DURATION_MS = 900_000
HIT_THRESHOLD = 70

# Columns of the clean tracks table, in published order.
CLEAN_COLUMNS = [*RAW_DATA_COLUMNS, "duration_min", "is_hit"]

# Model features in model order; popularity is left out because it defines the label.
MODEL_FEATURES = [
    "danceability", "energy", "loudness", "speechiness", "acousticness",
    "instrumentalness", "liveness", "valence", "tempo", "duration_min",
    "explicit", "key", "mode", "time_signature",
]
LABEL = "is_hit"

# Genre keywords that tag a genre as South Asian (substring match on the normalized genre).
SOUTH_ASIAN_KEYWORDS = ["indian", "punjabi", "desi", "bollywood", "bhangra"]
SOUTH_ASIAN_REGION = "Indian/South Asian"
GLOBAL_REGION = "Global"

# Popularity buckets: (order, label, exclusive lower bound, inclusive upper bound);
# the first bucket also holds its lower bound 0.
POPULARITY_BUCKETS = [
    (1, "0-20", None, 20),
    (2, "21-40", 20, 40),
    (3, "41-60", 40, 60),
    (4, "61-70", 60, 70),
    (5, "71-80", 70, 80),
    (6, "81-100", 80, 100),
]

# Text values that mean "missing" in the CSV exports, in any column.
MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
]

# Words accepted for the explicit flag in CSV exports.
TRUE_WORDS = ["True", "TRUE", "true"]
FALSE_WORDS = ["False", "FALSE", "false"]

# Cleaning rules in the order they apply, with the quality-report message of each.
CLEANING_RULES = [
    (1, "duplicate", "Removed {n} duplicate track_ids"),
    (2, "null_required", "Removed {n} rows with null critical fields"),
    (3, "bad_duration", "Removed {n} songs with 0ms duration"),
    (4, "too_long", "Removed {n} songs longer than 15 minutes"),
]
INDEX_COLUMN_MESSAGE = "Dropped unnamed index column"

# Display labels of the 0/1 codes.
EXPLICIT_LABELS = {0: "Clean", 1: "Explicit"}
HIT_PROFILE_LABELS = {0: "Non-Hit (popularity < 70)", 1: "Hit (popularity ≥ 70)"}
HIT_PIE_LABELS = {0: "Not a Hit", 1: "Hit (≥70)"}

# Columns of the raw profile that have a valid range.
RANGE_CHECKS = {
    **{c: (0.0, 1.0) for c in UNIT_FEATURES},
    "popularity": POPULARITY_RANGE,
}

SPLIT_SEED = 42
TEST_FRACTION = 0.2
