"""Re-exports all jobs in one namespace. Each is called as `job(spark, data_dir, ...)` and returns a DataFrame."""

from quarterwatt.plans.evaluation.baselines import (
    actual_vs_predicted,
    approx_error_quantiles,
    baseline_comparison,
    forecast_error_by_lead,
    regression_metrics,
)
from quarterwatt.plans.evaluation.intervals import prediction_intervals
from quarterwatt.plans.ingest.deliveries import (
    csv_history_load,
    csv_parse_audit,
    csv_series_scan,
    input_contract_check,
    weather_csv_scan,
)
from quarterwatt.plans.ingest.feeds import (
    feed_snapshot_table,
    json_records_extract,
    rest_feed_scan,
)
from quarterwatt.plans.ingest.merges import dam_latest_merge, feed_history_upsert
from quarterwatt.plans.quality.defects import (
    duplicate_stamp_report,
    incomplete_row_report,
    series_gap_report,
    timestamp_parts,
)
from quarterwatt.plans.quality.drift import feature_drift_report
from quarterwatt.plans.quality.feeds import (
    feed_health_report,
    feed_revision_report,
    weather_measure_check,
)
from quarterwatt.plans.quality.previews import (
    head_tail_preview,
    latest_n,
    latest_row,
    tail_mean,
)
from quarterwatt.plans.quality.profiles import (
    approx_describe,
    describe_numeric,
    null_profile,
    series_summary,
)
from quarterwatt.plans.quality.serving_skew import serving_skew_report
from quarterwatt.plans.series.alignment import (
    asof_join_backward,
    inner_align,
    next_bucket_label_join,
    outer_align,
    price_change,
    resample_mean,
    weather_asof_join,
)
from quarterwatt.plans.series.windows import (
    calendar_features,
    forward_fill,
    lag_features,
    rolling_stats_partial,
    rolling_stats_prior,
    sequence_windows,
    sort_by_time,
    unkeyed_series_features,
)
from quarterwatt.plans.serving.inputs import cutoff_serving_row, minute_serving_row
from quarterwatt.plans.serving.notices import format_report, prediction_csv_sink
from quarterwatt.plans.serving.submission import submission_export
from quarterwatt.plans.training.minute_tables import (
    assemble_features,
    csv_to_minute_features,
    minute_feature_refresh,
    minute_feature_table,
    single_market_training_table,
)
from quarterwatt.plans.training.scalers import minmax_inverse, minmax_scale
from quarterwatt.plans.training.splitting import (
    chronological_split,
    shared_time_split,
    shuffled_split,
)
from quarterwatt.streaming.aggregates import (
    stream_error_monitor,
    stream_latest_price,
    stream_resample_mean,
)
from quarterwatt.streaming.labels import stream_label_join
from quarterwatt.streaming.rolling import stream_rolling_features

__all__ = [
    "actual_vs_predicted",
    "approx_describe",
    "approx_error_quantiles",
    "asof_join_backward",
    "assemble_features",
    "baseline_comparison",
    "calendar_features",
    "chronological_split",
    "csv_history_load",
    "csv_parse_audit",
    "csv_series_scan",
    "csv_to_minute_features",
    "cutoff_serving_row",
    "dam_latest_merge",
    "describe_numeric",
    "duplicate_stamp_report",
    "feature_drift_report",
    "feed_health_report",
    "feed_history_upsert",
    "feed_revision_report",
    "feed_snapshot_table",
    "forecast_error_by_lead",
    "format_report",
    "forward_fill",
    "head_tail_preview",
    "incomplete_row_report",
    "inner_align",
    "input_contract_check",
    "json_records_extract",
    "lag_features",
    "latest_n",
    "latest_row",
    "minmax_inverse",
    "minmax_scale",
    "minute_feature_refresh",
    "minute_feature_table",
    "minute_serving_row",
    "next_bucket_label_join",
    "null_profile",
    "outer_align",
    "prediction_csv_sink",
    "prediction_intervals",
    "price_change",
    "regression_metrics",
    "resample_mean",
    "rest_feed_scan",
    "rolling_stats_partial",
    "rolling_stats_prior",
    "sequence_windows",
    "series_gap_report",
    "series_summary",
    "serving_skew_report",
    "shared_time_split",
    "shuffled_split",
    "single_market_training_table",
    "sort_by_time",
    "stream_error_monitor",
    "stream_label_join",
    "stream_latest_price",
    "stream_resample_mean",
    "stream_rolling_features",
    "submission_export",
    "tail_mean",
    "timestamp_parts",
    "unkeyed_series_features",
    "weather_asof_join",
    "weather_csv_scan",
    "weather_measure_check",
]
