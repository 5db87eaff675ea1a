"""Retrain the buyer model as outcomes arrive, and score leads with the best version so far."""

from __future__ import annotations

from functools import partial

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, lit, struct, unix_micros

from forecourt.jobs.propensity import lead_scores
from forecourt.models import buyer
from forecourt.operators.encoding import union_with_source
from forecourt.operators.metrics import BinaryMetrics
from forecourt.operators.outcomes import CONVERSION_WINDOW_MICROS
from forecourt.session import materialise, create_small_dataframe, spooled
from forecourt.sources.saved_models import load_model, load_or_fit
from forecourt.sources.stored import StoredTable
from forecourt.streaming.runner import RunningStream, append_idempotently, start

MIN_GAIN = 0.0

_VERSIONS_SCHEMA = (
    "version int, arrived_sales bigint, training_examples bigint, held_out_examples bigint,"
    " area_roc double, rival_area_roc double, promoted boolean, live_version int"
)


class ModelRetrainer:
    """Champion/challenger retraining for the buyer model, with versions stored under ``output``.

    Version 0 is trained on the historical tables. Each micro-batch's leads are scored by the version
    that was live when the batch started. If the batch contains sales, a new version is then trained
    on the historical and streamed data, so the trigger interval controls the retraining frequency.
    The new version is promoted if its ROC AUC exceeds the live version's by more than ``min_gain``
    on the holdout customers, who are never used for training.
    """

    def __init__(
        self,
        past_leads: DataFrame,
        past_sales: DataFrame,
        output: str,
        min_gain: float = MIN_GAIN,
    ) -> None:
        self._spark = past_leads.sparkSession
        self._output = output
        self._past_leads = past_leads
        self._past_sales = past_sales
        self._min_gain = min_gain
        self.leads = StoredTable(self._spark, f"{output}/leads")
        self.sales = StoredTable(self._spark, f"{output}/sales")
        self.versions = StoredTable(
            self._spark, f"{output}/versions", schema=_VERSIONS_SCHEMA
        )
        self.scores = StoredTable(
            self._spark,
            f"{output}/scores",
            schema="row_seq bigint, customer_id string, probability double, prediction double, version int",
        )

    def start(
        self, leads: DataFrame, sales: DataFrame, every: str | None = None
    ) -> RunningStream:
        """Start consuming both streams. The result lists each version and how many leads it has scored."""
        if not self.versions.exists():
            self._challenge(self._past_leads, self._past_sales, None, 0, None)
        events = leads.select(struct("*").alias("lead")).unionByName(
            sales.select(struct("*").alias("sale")), allowMissingColumns=True
        )
        return start(events, self.versions, self._step, every, self._history)

    def _history(self, versions: DataFrame) -> DataFrame:
        scored_counts = (
            self.scores.read().groupBy("version").agg(count("*").alias("leads_scored"))
        )
        return versions.join(scored_counts, "version", "left").fillna(
            {"leads_scored": 0}
        )

    def _model_path(self, version: int) -> str:
        return f"{self._output}/models/{version}"

    def _newest(self) -> Row:
        return self.versions.read().orderBy(desc("version")).first()

    def _live_model(self, latest: Row | None) -> GBTClassificationModel | None:
        if latest is None or latest.live_version is None:
            return None
        return load_model(
            self._spark, GBTClassificationModel, self._model_path(latest.live_version)
        )

    def _step(self, batch_df: DataFrame, batch_id: int) -> None:
        leads = batch_df.filter("lead IS NOT NULL").select("lead.*")
        sales = materialise(
            batch_df.filter("sale IS NOT NULL").select("sale.*").distinct()
        )
        latest = self._newest()
        version = lit(latest.live_version).cast("int")
        scores = lead_scores(self._live_model(latest), leads)
        append_idempotently(
            self.scores, scores.withColumn("version", version), batch_id
        )
        append_idempotently(self.leads, leads, batch_id)
        append_idempotently(self.sales, sales, batch_id)
        if sale_count := sales.count():
            self._challenge(
                *self._known_outcomes(),
                latest,
                latest.arrived_sales + sale_count,
                batch_id,
            )
        else:
            self.versions.append(
                create_small_dataframe(self._spark, [], _VERSIONS_SCHEMA), batch_id
            )

    def _known_outcomes(self) -> tuple[DataFrame, DataFrame]:
        """Return the leads whose 30-day conversion window has closed, and all sales so far.

        Leads that convert early are also excluded until their window closes. Including them would
        inflate the conversion rate of recent leads.
        """
        streamed_sales = self.sales.read()
        latest_sale_micros = streamed_sales.agg(
            F.max(unix_micros("booked_at"))
        ).first()[0]
        id_cols = ["row_seq", "customer_id"]
        sales = self._past_sales.select(*id_cols).union(
            streamed_sales.select(*id_cols).distinct()
        )
        mature_leads = self.leads.read().filter(
            unix_micros("captured_at") + CONVERSION_WINDOW_MICROS
            <= lit(latest_sale_micros)
        )
        return (
            self._past_leads.union(mature_leads.select(*self._past_leads.columns)),
            sales,
        )

    def _challenge(
        self,
        leads: DataFrame,
        sales: DataFrame,
        latest: Row | None,
        streamed_sale_count: int,
        batch_id: int | None,
    ) -> None:
        """Train the next version, evaluate it against the live model, and record the promotion decision."""
        version, live_version = (
            (0, None) if latest is None else (latest.version + 1, latest.live_version)
        )
        with spooled(buyer.build_examples_with_split(leads, sales)) as examples:
            fit = partial(buyer.fit_classifier, examples)
            challenger = load_or_fit(
                self._spark, GBTClassificationModel, self._model_path(version), fit
            )

            holdout = examples.filter("held_out")
            models = {"new": challenger, "live": self._live_model(latest)}
            predictions = union_with_source(
                {
                    name: buyer.with_scores(model, holdout)
                    for name, model in models.items()
                }
            )
            metrics = BinaryMetrics(
                predictions, ["source"], "probability", "weight"
            ).ranking_area()
            auc_by_model = dict(metrics.select("source", "area_roc").collect())
            counts_by_split = dict(
                examples.groupBy("held_out").agg(F.sum("weight")).collect()
            )
        challenger_auc = auc_by_model.get("new")
        live_auc = auc_by_model.get("live")

        is_better = (
            None not in (challenger_auc, live_auc)
            and challenger_auc > live_auc + self._min_gain
        )
        promoted = challenger is not None and (live_version is None or is_better)
        split_sizes = counts_by_split.get(False, 0), counts_by_split.get(True, 0)
        record = (
            version,
            streamed_sale_count,
            *split_sizes,
            challenger_auc,
            live_auc,
            promoted,
            version if promoted else live_version,
        )
        self.versions.append(
            create_small_dataframe(self._spark, [record], _VERSIONS_SCHEMA), batch_id
        )
