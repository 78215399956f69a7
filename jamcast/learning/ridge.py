"""Per-target ridge regression of the next minute's speed.

Least squares needs only the R factor of the data's QR decomposition: a small triangular matrix that
gives the same squared error as the full data for any weight vector. One factor is computed per target
and week, then the factors are stacked and solved. No group holds a target's full history, and unlike
summed cross products the factors stay numerically stable with extreme speed outliers.
"""

from datetime import datetime

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jamcast.functions.clock import DAY, period_index
from jamcast.functions.scoring import dot
from jamcast.operators.examples import in_last_hour
from jamcast.operators.skew import never_broadcast
from jamcast.parallel import pickle_module_by_value

pickle_module_by_value(__name__)

_FIT_RESULT_SCHEMA = "n_train BIGINT, n_test BIGINT, test_rmse DOUBLE, intercept DOUBLE, weights ARRAY<DOUBLE>"


def _compute_triangular_factors(values: pd.Series, n_examples: pd.Series) -> pd.Series:
    """Return the flattened R factor of each flattened example matrix."""
    factors = (
        np.linalg.qr(flat_matrix.reshape(n, -1), mode="r").ravel()
        for flat_matrix, n in zip(values, n_examples)
    )
    return pd.Series(factors, dtype=object)


def _solve_ridge(
    train_factors: np.ndarray,
    test_factors: np.ndarray,
    n_train: int,
    n_test: int,
    penalty: float,
) -> tuple:
    """Return one target's ``_FIT_RESULT_SCHEMA`` row. Factor columns are the constant 1, the features and the speed."""
    penalty_rows = np.sqrt(penalty * n_train) * np.eye(train_factors.shape[1])[1:-1]
    r_factor = np.linalg.qr(np.vstack([train_factors, penalty_rows]), mode="r")
    n_params = train_factors.shape[1] - 1
    solution = np.linalg.solve(r_factor[:n_params, :-1], r_factor[:n_params, -1])
    rmse = (
        np.linalg.norm(test_factors @ np.append(solution, -1)) / np.sqrt(n_test)
        if n_test
        else None
    )
    return n_train, n_test, rmse, solution[0], solution[1:]


def fit_speed_models(
    examples: DataFrame, latest_ts: datetime, penalty: float = 1.0
) -> DataFrame:
    """Fit one model per target on examples before the last hour, and compute ``test_rmse`` on that hour.

    The ``intercept`` and ``weights`` minimise the mean squared error plus ``penalty`` times the
    squared L2 norm of the weights. Features are not scaled. Targets without training examples are omitted.
    """

    def solve_batch(batch: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(
            _solve_ridge(
                row.train.reshape(-1, row.width),
                row.test.reshape(-1, row.width),
                row.n_train,
                row.n_test,
                penalty,
            )
            for row in batch.itertuples()
        )

    weekly_factors = (
        examples.groupBy(
            "target_id",
            in_last_hour(latest_ts).alias("tests"),
            period_index("anchor_ts", 7 * DAY),
        )
        .agg(
            F.expr("count(*) AS n"),
            F.expr(
                "flatten(collect_list(concat(array(1D), features, array(speed)))) AS numbers"
            ),
        )
        .withColumn(
            "factor",
            F.pandas_udf(_compute_triangular_factors, "ARRAY<DOUBLE>")("numbers", "n"),
        )
    )
    stacked_factors = weekly_factors.groupBy("target_id").agg(
        F.expr("max(size(numbers) div n) AS width"),
        F.expr("sum(if(tests, 0, n)) AS n_train"),
        F.expr("sum(if(tests, n, 0)) AS n_test"),
        F.expr("flatten(collect_list(factor) FILTER (WHERE NOT tests)) AS train"),
        F.expr("flatten(collect_list(factor) FILTER (WHERE tests)) AS test"),
    )
    fit_result = F.pandas_udf(solve_batch, _FIT_RESULT_SCHEMA)(
        F.struct("width", "n_train", "n_test", "train", "test")
    )
    return (
        stacked_factors.where("n_train > 0")
        .select("target_id", fit_result.alias("fit"))
        .select("target_id", "fit.*")
    )


def predict_speeds(models: DataFrame, features: DataFrame) -> DataFrame:
    """Join each model to its target's ``features`` and add the unclipped ``next_speed`` prediction."""
    next_speed = F.col("intercept") + dot("weights", "features")
    return (
        never_broadcast(models)
        .join(features, "target_id")
        .withColumn("next_speed", next_speed)
    )
