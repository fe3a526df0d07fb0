"""Queries compared with expected-result SQL run by DuckDB over the same tables."""

import os

import pytest

from panelfit.plans import intake, profile, requests, tiers
from tests.compare import duck, rows_match

CASES = [
    ("clean_panel", intake.clean_panel, intake.CLEAN_PANEL_SQL),
    ("holdout_split", intake.holdout_split, intake.HOLDOUT_SPLIT_SQL),
    ("kfold_assign", intake.kfold_assign, intake.KFOLD_ASSIGN_SQL),
    ("group_split", intake.group_split, intake.GROUP_SPLIT_SQL),
    ("table_overview", intake.table_overview, intake.TABLE_OVERVIEW_SQL),
    ("region_levels", intake.region_levels, intake.REGION_LEVELS_SQL),
    ("log_sqrt_features", intake.log_sqrt_features, intake.LOG_SQRT_FEATURES_SQL),
    ("min_max_scale", intake.min_max_scale, intake.MIN_MAX_SCALE_SQL),
    ("standardize_features", intake.standardize_features, intake.STANDARDIZE_FEATURES_SQL),
    ("country_mean_target", tiers.country_mean_target, tiers.COUNTRY_MEAN_TARGET_SQL),
    ("group_mean_baseline", tiers.group_mean_baseline, tiers.GROUP_MEAN_BASELINE_SQL),
    ("quantile_edges", tiers.quantile_edges, tiers.QUANTILE_EDGES_SQL),
    ("assign_bands", tiers.assign_bands, tiers.ASSIGN_BANDS_SQL),
    ("band_medians", tiers.band_medians, tiers.BAND_MEDIANS_SQL),
    ("panel_changes", intake.panel_changes, intake.PANEL_CHANGES_SQL),
    ("null_counts", intake.null_counts, intake.NULL_COUNTS_SQL),
    ("one_hot_regions", intake.one_hot_regions, intake.ONE_HOT_REGIONS_SQL),
    ("preview_rows", intake.preview_rows, intake.PREVIEW_ROWS_SQL),
    ("target_correlation_rank", profile.target_correlation_rank, profile.TARGET_CORRELATION_RANK_SQL),
    ("collinear_pairs", profile.collinear_pairs, profile.COLLINEAR_PAIRS_SQL),
    ("describe_columns", profile.describe_columns, profile.DESCRIBE_COLUMNS_SQL),
    ("column_ranges", profile.column_ranges, profile.COLUMN_RANGES_SQL),
    ("skew_screen", profile.skew_screen, profile.SKEW_SCREEN_SQL),
    ("modal_share", profile.modal_share, profile.MODAL_SHARE_SQL),
    ("transformed_correlation", profile.transformed_correlation, profile.TRANSFORMED_CORRELATION_SQL),
    ("correlation_matrix", profile.correlation_matrix, profile.CORRELATION_MATRIX_SQL),
    ("route_tier", requests.route_tier, requests.ROUTE_TIER_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, folder, name, fn, sql):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    got = fn(spark, data_dir)
    con = duck(data_dir)
    want = con.execute(sql).fetchall()
    cols = [d[0] for d in con.description]
    assert [c.lower() for c in got.columns] == [c.lower() for c in cols]
    ok, diff = rows_match([tuple(r) for r in got.collect()], want)
    assert ok, diff
