"""Estimators and the fitted text model, as ``pyspark.ml`` stages."""

from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame

from tagloom.learning.linear_model import LinearModel
from tagloom.learning.problems import Fit
from tagloom.learning.settings import DEFAULT_SETTINGS, SvmSettings
from tagloom.learning.solutions import fit_in_blocks
from tagloom.learning.training_set import training_set
from tagloom.operators.features import TextFeaturizer
from tagloom.operators.labelled import to_label_array
from tagloom.schema import get_label_columns
from tagloom.session import run_concurrently


class MultiLabelSvm(Estimator):
    """Fits one independent classifier per label from the ``vector`` column and ``actual`` array.

    A constant label gets no weights and an intercept of 1 or -1. Fits in the same job can share
    the budget for collected gradients; ``allowance`` is the fraction that this fit may use.
    """

    def __init__(
        self,
        labels: Sequence[str],
        settings: SvmSettings = DEFAULT_SETTINGS,
        allowance: float = 1.0,
    ):
        super().__init__()
        self.labels = list(labels)
        self.settings = settings
        self.allowance = allowance

    def _fit(self, dataset: DataFrame) -> LinearModel:
        with training_set(dataset, self.labels, allowance=self.allowance) as training:
            return fit_in_blocks(training, Fit(self.settings))


class TextModel(Model):
    """Scores raw text, adding the ``margins`` and ``predicted`` array columns.

    Holds the featurizer used in training and optional training metadata: the ``settings`` and the
    ``search_results`` they were selected from. A calibrated model also has ``curves``, which maps
    each label to the slope and offset that convert a margin to log-odds.
    """

    def __init__(
        self,
        featurizer: TextFeaturizer,
        linear_model: LinearModel,
        settings: SvmSettings | None = None,
        search_results: DataFrame | None = None,
        curves: Mapping[str, Sequence[float]] | None = None,
    ):
        super().__init__()
        self.featurizer = featurizer
        self.linear = linear_model
        self.settings = settings
        self.search_results = search_results
        self.curves = curves

    @property
    def labels(self) -> list[str]:
        """Label names, in the same order as ``margins`` and ``predicted``."""
        return self.linear.labels

    def _transform(self, dataset: DataFrame) -> DataFrame:
        run_concurrently(
            dataset.sparkSession, [self.featurizer.preload, self.linear.preload]
        )
        return self.linear.transform(self.featurizer.transform(dataset)).drop("vector")


class TextClassifier(Estimator):
    """Fits a ``TextModel`` on all label columns of a wide table."""

    def __init__(
        self, featurizer: TextFeaturizer, settings: SvmSettings = DEFAULT_SETTINGS
    ):
        super().__init__()
        self.featurizer = featurizer
        self.settings = settings

    def _fit(self, dataset: DataFrame) -> TextModel:
        train_df = self.featurizer.transform(to_label_array(dataset))
        linear_model = MultiLabelSvm(get_label_columns(dataset), self.settings).fit(
            train_df
        )
        return TextModel(self.featurizer, linear_model, self.settings)
