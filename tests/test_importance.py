"""Importance ranks and feature names against SQL, plus worked examples."""

from __future__ import annotations

import pytest

from compare import assert_same
from wardflow.plans import importance as im

SQL_CASES = [
    ("mean_importance_ranks", im.MEAN_IMPORTANCE_RANKS_SQL),
    ("rank_across_outcomes", im.RANK_ACROSS_OUTCOMES_SQL),
    ("rank_across_folds", im.RANK_ACROSS_FOLDS_SQL),
    ("parse_feature_names", im.PARSE_FEATURE_NAMES_SQL),
    ("name_item_features", im.NAME_ITEM_FEATURES_SQL),
    ("name_code_features", im.NAME_CODE_FEATURES_SQL),
]


@pytest.mark.parametrize("name,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_against_sql(spark, data_dir, duck, name, sql):
    assert_same(getattr(im, name)(spark, data_dir), duck, sql)
