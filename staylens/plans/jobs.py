"""Whole jobs: from the source tables to every written output of a run.

Each job takes the hotel list and its settings as parameters, writes its outputs below an output
folder (for all hotels together and, where useful, partitioned by hotel), and returns its main
table. Outputs are committed tables: rerunning a job commits newer snapshots with the same
content, which readers then see in place of the earlier ones; nothing is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.config import EvaluationSettings, IntervalSettings, PanelSettings
from staylens.operators import evaluation, features, horizon, quality, results, scope
from staylens.plans.baseline import BaselineInputs
from staylens.plans.evaluation import STAGE_VERSION, EvaluationRun, Store, modelling_filter
from staylens.plans.interval import IntervalInputs
from staylens.session import input_fingerprint, work_path
from staylens.sources.model_input_io import read_model_input_text, write_model_input_text
from staylens.sources.sinks import PANEL_ORDER, current_snapshot, read_back, write_combined_and_per_hotel, write_table


def _require_active(spark: SparkSession, hotels: DataFrame) -> None:
    scope.require_rows(scope.active_hotels(hotels), "no active hotel")


def run_baseline_preprocessing(spark: SparkSession, data_dir: str, output_dir: str,
                               requested: list[str] | None = None,
                               settings: PanelSettings = PanelSettings()) -> DataFrame:
    """Cleaned panel, model input, model-ready rows, quality and compset reports and the sample.

    The panel is written first and every later output reads it back, so the expensive panel is
    computed once and the lineage of the reports starts at stored files.
    """
    b = BaselineInputs(spark, data_dir, settings, requested=requested or [])
    _require_active(spark, b.src.hotels)
    parts = b.parts()
    panel_df = parts.baseline_panel()
    panel = read_back(spark, write_combined_and_per_hotel(panel_df, output_dir, "baseline_panel")["all_hotels"], panel_df)
    model_df = features.model_input(panel, settings.max_lead)
    model_rows = read_back(spark, write_combined_and_per_hotel(model_df, output_dir, "model_input")["all_hotels"], model_df)
    scope.require_rows(model_rows, "no hotel yields model input")
    write_model_input_text(model_rows, f"{output_dir}/model_input_text")
    write_combined_and_per_hotel(features.model_ready(model_rows), output_dir, "model_ready")
    own_choice = parts.own_choice
    hotel_report = quality.hotel_quality(panel, model_rows, own_choice)
    hotel_report = read_back(spark, write_table(hotel_report, f"{output_dir}/hotel_quality",
                                                sort_by=["hotel_id"]), hotel_report)
    write_table(quality.lead_time_quality(model_rows), f"{output_dir}/lead_time_quality",
                sort_by=["hotel_id", "lead_time"])
    write_table(quality.compset_row_coverage(model_rows, b.comp_map), f"{output_dir}/compset_row_coverage")
    coverage = quality.compset_competitor_coverage(model_rows, b.comp_tokens)
    coverage = read_back(spark, write_table(coverage, f"{output_dir}/compset_competitor_coverage"), coverage)
    write_table(quality.compset_reason_summary(coverage), f"{output_dir}/compset_reason_summary")
    write_table(quality.portfolio_quality(hotel_report, model_rows, settings), f"{output_dir}/portfolio_quality")
    write_table(quality.sample_per_hotel(model_rows), f"{output_dir}/sample_per_hotel", sort_by=PANEL_ORDER)
    return model_rows


def baseline_preprocessing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The baseline job over all active hotels with default settings; returns the model input."""
    return run_baseline_preprocessing(spark, data_dir, work_path(spark, "baseline_job"))


def run_interval_features(spark: SparkSession, data_dir: str, output_dir: str,
                          requested: list[str] | None = None,
                          settings: IntervalSettings = IntervalSettings()) -> DataFrame:
    """Long panel, wide lead-time table, feature table and run summaries of the interval job."""
    i = IntervalInputs(spark, data_dir, settings, requested=requested or [])
    _require_active(spark, i.src.hotels)
    parts = i.parts()
    long_df = parts.panel()
    long = read_back(spark, write_combined_and_per_hotel(long_df, output_dir, "interval_panel")["all_hotels"], long_df)
    scope.require_rows(long, "no hotel yields panel rows")
    wide_h = horizon.lead_time_pivot(long, settings.max_lead, with_horizon=True)
    wide_h = read_back(spark, write_table(wide_h, f"{output_dir}/_wide_with_horizon"), wide_h)
    wide = wide_h.select(*horizon.PIVOT_COLUMNS)
    write_combined_and_per_hotel(wide, output_dir, "lead_time_pivot")
    feats = horizon.feature_table(wide_h, settings.max_lead)
    feats_path = write_combined_and_per_hotel(feats, output_dir, "features")["all_hotels"]
    summary = horizon.interval_hotel_summary(long, wide, parts.comp)
    summary = read_back(spark, write_table(summary, f"{output_dir}/hotel_summary"), summary)
    write_table(horizon.interval_portfolio_summary(summary), f"{output_dir}/portfolio_summary")
    return read_back(spark, feats_path, feats)


def interval_feature_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The interval job over all active hotels with default settings; returns the feature table."""
    return run_interval_features(spark, data_dir, work_path(spark, "interval_job"))


def run_model_evaluation(spark: SparkSession, model_input_path: str, output_dir: str,
                         hotels: list[str] | None = None,
                         settings: EvaluationSettings = EvaluationSettings()) -> DataFrame:
    """Every model result table of an evaluation over written model input; returns the holdout."""
    rows = modelling_filter(read_model_input_text(spark, model_input_path), settings, hotels)
    scope.require_rows(rows, "no modelling rows")
    # Stages are reused only by runs over the same snapshot, hotels and settings.
    key = input_fingerprint(spark, [current_snapshot(spark, model_input_path)], f"{STAGE_VERSION} {hotels!r} {settings!r}")
    run = EvaluationRun(spark, rows, Store(spark, f"{output_dir}/_stages/{key}"), settings)
    holdout = run.holdout()
    scope.require_rows(holdout, "no model run completed")
    s = settings.split_scheme
    tables = {
        "holdout_evaluation": holdout,
        "secondary_diagnostics": evaluation.secondary_diagnostics(run.rows, run.folds, run.kept, settings),
        "glm_coefficients": run.glm_inference().withColumn("split_scheme", F.lit(s)),
        "glm_diagnostics": run.glm_diagnostics().withColumn("split_scheme", F.lit(s)),
        "feature_audit": run.feature_audit(),
        "model_run_status": run.status(),
    }
    by_split = results.portfolio_by_split(holdout)
    coef = results.coefficient_summary(run.glm_inference(), s)
    tables.update({
        "portfolio_by_split": by_split,
        "model_leaderboard": results.model_leaderboard(by_split).orderBy("weighted_mae", "model", "dataset_used"),
        "model_vs_baseline": run.versus_baseline(),
        "best_model": results.best_model(holdout),
        "coefficient_summary": coef,
        "top_coefficients": results.top_coefficients(coef),
        "top_price_coefficients": results.top_coefficients(coef, price_only=True),
    })
    paths = {name: write_table(df, f"{output_dir}/{name}") for name, df in tables.items()}
    return read_back(spark, paths["holdout_evaluation"], holdout)


def glm_evaluation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline job to written model input, then the full model evaluation on it."""
    root = work_path(spark, "model_job")
    run_baseline_preprocessing(spark, data_dir, f"{root}/preprocessing")
    return run_model_evaluation(spark, f"{root}/preprocessing/model_input_text", f"{root}/evaluation")
