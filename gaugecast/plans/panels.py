"""Jobs for generic (non-weather) daily panels with caller-specified column names."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gaugecast.models.base import save_model
from gaugecast.models.panel_features import PanelFeatureEstimator
from gaugecast.operators.gaps import audit_gaps
from gaugecast.operators.panel import records_to_panel
from gaugecast.operators.splits import (
    VALIDATION_MONTHS,
    filter_train_rows,
    with_holdout,
)
from gaugecast.schema import PanelSpec, quoted
from gaugecast.session import repartition_for_parallelism
from gaugecast.sources.storage import (
    frees_scratch,
    resolve_output_dir,
    materialize_parquet,
    write_tables,
)
from gaugecast.sources.tables import read_records


@frees_scratch
def named_panel_features(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    table: str = "lineitem",
    entity: str = "l_suppkey",
    date: str = "l_shipdate",
    target: str = "l_quantity",
    measures: Sequence[str] | str = ("l_extendedprice",),
    validation_months: int = VALIDATION_MONTHS,
) -> DataFrame:
    """Audit, split and build features for any table of dated records (by default, shipments by supplier).

    Records are averaged per `entity` and day, and each entity's last `validation_months` are held
    out. `measures` also accepts a comma-separated string. Writes `features` (with the caller's column
    names), `gaps` (the gap audit per entity) and `model` (the medians and encodings fitted on the
    training rows). Load the model with `FittedPanelFeatures.load` to transform new rows.
    """
    measure_cols = tuple(
        filter(None, measures.split(",")) if isinstance(measures, str) else measures
    )
    output_path = resolve_output_dir(spark, output_dir)
    spec = PanelSpec(entity, date, target, measure_cols)
    estimator = PanelFeatureEstimator(spec)
    panel_df = records_to_panel(read_records(spark, input_dir, table, spec), spec)
    split_df = materialize_parquet(
        with_holdout(panel_df, validation_months, spec=spec).drop("cutoff")
    )
    model = estimator.fit(filter_train_rows(split_df))
    output_cols = dict.fromkeys(
        [*spec.key, "role", "delta_days", *spec.values, *model.features]
    )
    features_df = model.transform(
        repartition_for_parallelism(split_df, quoted(entity))
    ).select(*map(quoted, output_cols))
    written_tables = write_tables(
        output_path, features=features_df, gaps=audit_gaps(split_df, spec=spec)
    )
    save_model(spark, model, f"{output_path}/model")
    return written_tables["features"]
