"""Clinical constants of the bedside vital-sign preset.

The values below must match the published feature definitions exactly: item ids
per concept, unit conversions, valid ranges, categorical columns, outcomes and
score systems.  They are kept here as plain data so operators stay generic and
take column names and rules as arguments.
"""

from __future__ import annotations

# Vital-sign concepts and the chart item ids that measure each of them
# (two recording systems per concept), in feature order.
CONCEPT_ITEMS: dict[str, list[int]] = {
    "Heart_Rate": [211, 220045],
    "Weight": [763, 3581, 3583, 3693, 226512, 226531],
    "Respiratory_Rate": [618, 220210],
    "Arterial_BP_Systolic": [6, 51, 6701, 220050, 225309],
    "Arterial_BP_Diastolic": [8364, 8368, 8555, 220051, 225310],
    "Mean_Arterial_BP": [52, 224, 6702, 6927, 220052],
    "NBP_Systolic": [455, 220179],
    "NBP_Diastolic": [8441, 220180],
    "Mean_NBP": [456, 220181],
    "Temperature": [676, 678, 223761, 223762],
    "SpO2": [646, 220277],
}

# The 29 chart items whose latest reading is fetched: every concept item except weight and SpO2.
VITAL_SIGN_ITEMS: list[int] = [
    211, 220045, 618, 220210, 6, 51, 6701, 220050, 225309, 8364, 8368, 8555, 220051, 225310,
    52, 224, 6702, 6927, 220052, 455, 220179, 8441, 220180, 456, 220181, 676, 678, 223761, 223762,
]

# Linear unit conversions per item: value * scale + offset (Celsius to Fahrenheit, kg to lb).
ITEM_CONVERSIONS: dict[int, tuple[float, float]] = {
    676: (1.8, 32.0),
    223762: (1.8, 32.0),
    3581: (2.2, 0.0),
    226531: (2.2, 0.0),
}

# Inclusive valid range per concept; values outside become null (counts excepted).
CONCEPT_RANGES: dict[str, tuple[float, float]] = {
    "Heart_Rate": (0.0, 300.0),
    "Arterial_BP_Systolic": (0.0, 300.0),
    "Arterial_BP_Diastolic": (0.0, 300.0),
    "Mean_Arterial_BP": (0.0, 300.0),
    "NBP_Systolic": (0.0, 300.0),
    "NBP_Diastolic": (0.0, 300.0),
    "Mean_NBP": (0.0, 300.0),
    "Temperature": (77.0, 114.0),
    "SpO2": (0.0, 100.0),
    "Weight": (30.0, 500.0),
}

# Concepts that get a last-value feature.
LATEST_CONCEPTS: list[str] = ["Heart_Rate", "Respiratory_Rate", "Temperature"]

# Statistic suffixes of generated measurement features.
STATS: list[str] = ["mean", "max", "min", "stddev", "count"]
LATEST_SUFFIX = "lastmsrmt"

# Categorical columns of the static block.
CATEGORICALS: list[str] = [
    "admission_type", "insurance", "language", "religion",
    "marital_status", "ethnicity", "first_careunit", "gender",
]

# Categorical columns the model comparison leaves out.
COMPARISON_EXCLUDED: list[str] = ["insurance", "religion", "language", "marital_status", "ethnicity"]

# Strings that count as missing in a vocabulary.
NULL_LIKE: list[str] = ["nan", "NaN", "NAN", "null"]

# Severity score systems, in join order.
SCORE_SYSTEMS: list[str] = ["sapsii", "sofa", "sirs", "lods", "apsiii", "oasis"]
# Systems that publish a mortality probability.
SCORE_PROBABILITY_SYSTEMS: list[str] = ["sapsii", "lods", "apsiii", "oasis"]

# Recurrence horizons in whole days: label name -> largest floored gap that counts.
HORIZONS: dict[str, int] = {"r24hrs": 1, "r48hrs": 2, "r72hrs": 3, "r7days": 7, "r30days": 30}

# Outcome names as used in prediction tables, and the label column behind each.
OUTCOME_LABELS: dict[str, str] = {
    "24hrs": "r24hrs",
    "48hrs": "r48hrs",
    "72hrs": "r72hrs",
    "24hrs~72hrs": "r24to72hrs",
    "7days": "r7days",
    "30days": "r30days",
    "Bounceback": "bounceback",
}

# Age handling: de-identified elderly have birth dates about 300 years back.
ADULT_AGE = 18.0
ELDERLY_AGE = 91.4
MAX_PLAUSIBLE_AGE = 292.47

# Stays strictly shorter than this many days are flagged short.
SHORT_STAY_DAYS = 2.144537

# Columns with strictly more than this share of nulls are dropped.
MAX_NULL_SHARE = 0.60

# Tuning grids.
TREE_GRID = {"depths": [1, 2, 3, 4, 5, 6], "trees": [50, 100, 200, 1000, 1500], "rates": [0.1]}
ROUND_GRID = {"depths": [1, 2, 3, 4, 5, 6], "rounds": [50, 100, 150, 200], "rates": [0.1]}
