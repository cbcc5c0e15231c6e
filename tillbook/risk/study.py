"""Load or build the cases, model and predictions used by downstream risk jobs."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillbook.risk import scoring
from tillbook.risk.features import SOURCE_MARTS, build_cases
from tillbook.risk.logistic import LogisticModel
from tillbook.risk.training import TrainingSet, fit_logistic
from tillbook.risk.workspace import RiskWorkspace
from tillbook.sources.stored import Store
from tillbook.warehouse.storage import open_warehouse


class RiskArtifactLoader:
    """Loads each artifact from `refresh_dir`, the output of a previous run, if it exists there.

    Missing artifacts are built lazily on first access. Nothing is written to `refresh_dir`.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, refresh_dir: str | None = None
    ):
        self._warehouse = open_warehouse(spark, data_dir, refresh_dir)
        self._earlier = RiskWorkspace(Store(spark, refresh_dir))
        self._own = RiskWorkspace(Store(spark))

    @cached_property
    def cases(self) -> DataFrame:
        table = self._earlier.store.table("features/scoring_set")
        if table.exists():
            return table.read()
        return build_cases(self._warehouse.models(SOURCE_MARTS))

    @cached_property
    def model(self) -> LogisticModel:
        """The logistic model, always loaded from storage so new and reused models score the same."""
        if self._earlier.store.document("model/current").exists():
            return self._earlier.load_logistic_model()
        self._own.save_model(fit_logistic(TrainingSet.of(self.cases)))
        return self._own.load_logistic_model()

    @cached_property
    def predictions(self) -> DataFrame:
        table = self._earlier.store.table("outputs/predictions")
        return (
            table.read()
            if table.exists()
            else scoring.predictions(self.model, self.cases)
        )
