"""Export a single submission file using the better of two models."""

from pyspark.sql import DataFrame, SparkSession

from quarterwatt.cluster import run_together
from quarterwatt.columns import ACTUAL_PRICE, DAM_PRICE, PRICE, TIMESTAMP, ZONE
from quarterwatt.features.histories import upsert_dam_history
from quarterwatt.features.quarter_hour import (
    AHEAD_FEATURES,
    FORECAST_MEAN,
    ahead_examples,
    means_ahead,
)
from quarterwatt.models.boosting import BoostingSettings, fit_boosted, refit_boosted
from quarterwatt.models.forest import ForestSettings, fit_forest
from quarterwatt.operators.metrics import compute_overall_metrics
from quarterwatt.operators.splits import (
    TEST,
    TRAIN,
    VALIDATION,
    SplitBoundaries,
    filter_splits,
    split_chronologically,
)
from quarterwatt.operators.timeline import Timeline
from quarterwatt.operators.versions import get_latest_prices, deduplicate_by_precedence
from quarterwatt.plans.serving.layouts import with_run_metrics
from quarterwatt.sources.tables import DAM_LATEST, PRICE_HISTORIES, read_tables
from quarterwatt.storage.exports import write_single_csv
from quarterwatt.storage.workspace import JobFolder, materialize

_SPLIT_BOUNDARIES = SplitBoundaries(train_end=0.7, validation_end=0.8)


def submission_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    boosting: BoostingSettings = BoostingSettings(),
    bagging: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Predict the quarter-hour after each zone's latest forecasts and write a single `submission.csv`.

    A random forest and gradient-boosted trees are both trained on the earliest 80% of each zone. The number
    of boosting rounds is tuned first, using the last eighth of that data for validation. The model with the
    lower MAE on the remaining 20% makes the prediction, with ties going to the forest. A rerun overwrites
    the file. No email is sent.
    """
    folder = JobFolder.open(spark, "submission_export", output_dir)
    examples, timeline = _build_examples(spark, data_dir)
    labelled = split_chronologically(
        examples.dropna(subset=[ACTUAL_PRICE]), timeline, _SPLIT_BOUNDARIES, store=True
    )
    train_val_df = filter_splits(labelled, TRAIN, VALIDATION)
    forest_model, boosted_model = run_together(
        spark,
        lambda: fit_forest(train_val_df, AHEAD_FEATURES, bagging),
        lambda: refit_boosted(
            fit_boosted(labelled, AHEAD_FEATURES, boosting), train_val_df, boosting
        ),
    )
    models = {"forest": forest_model, "boosted": boosted_model}
    test_df = filter_splits(labelled, TEST)
    mae_by_model = {
        name: compute_overall_metrics(model.predict(test_df), ACTUAL_PRICE)["mae"]
        for name, model in models.items()
    }
    best_name = min(mae_by_model, key=mae_by_model.get)

    latest_predictions = models[best_name].predict(
        deduplicate_by_precedence(examples, [ZONE], TIMESTAMP), PRICE
    )
    latest_predictions = latest_predictions.select(
        ZONE, TIMESTAMP, FORECAST_MEAN, DAM_PRICE, PRICE
    )
    predictions = folder.save(
        with_run_metrics(
            latest_predictions, model=best_name, test_mae=mae_by_model[best_name]
        ),
        "predictions",
    )
    write_single_csv(
        predictions.select(ZONE, TIMESTAMP, PRICE), folder / "submission.csv"
    )
    folder.report(
        forest_test_mae=mae_by_model["forest"],
        boosted_test_mae=mae_by_model["boosted"],
        model=best_name,
    )
    return predictions


def _build_examples(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Timeline]:
    forecast, actual, dam, dam_latest = read_tables(
        spark, data_dir, *PRICE_HISTORIES, DAM_LATEST
    )
    forecast_means = materialize(means_ahead(forecast))
    timeline = Timeline.measure(forecast_means, actual, dam, dam_latest)
    examples = ahead_examples(
        forecast_means,
        get_latest_prices(actual),
        upsert_dam_history(dam, dam_latest),
        timeline,
    )
    return materialize(timeline.merge(examples)), timeline
