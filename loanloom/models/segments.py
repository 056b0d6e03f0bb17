"""Borrower segmentation by loan count, total loan amount and late repayment rate."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.functions.draws import DEFAULT_SEED
from loanloom.functions.lending import is_overdue
from loanloom.functions.numbers import sum_columns, sum_money, ratio
from loanloom.operators.loans import approved, count_loan_copies, with_loan_totals
from loanloom.session import run_concurrently
from loanloom.sources.scratch import materialize

_CELLS_PER_STDDEV = 20
_CELL_PARTITIONS = 4
_KMEANS_RUNS = 3


def borrower_figures(applications: DataFrame, repayments: DataFrame) -> DataFrame:
    """Return each borrower's number of `loans`, total `amount` and `late_share` of repayments."""
    loans = approved(applications, "customer_id").filter(F.col("loan_amount") > 0)
    totals = {"payments": F.count("*"), "late": F.count_if(is_overdue())}
    late_shares = (
        with_loan_totals(count_loan_copies(loans, "customer_id"), repayments, **totals)
        .groupBy("customer_id")
        .agg(ratio(F.sum("late"), F.sum("payments")).alias("late_share"))
    )
    return (
        loans.groupBy("customer_id")
        .agg(F.count("*").alias("loans"), sum_money("loan_amount").alias("amount"))
        .join(late_shares, "customer_id", "left")
        .fillna({"late_share": 0.0})
    )


def _standardise_features(df: DataFrame, features: list[Column]) -> list[Column]:
    moments = [
        F.array(F.round(F.avg(col), 9), F.round(F.stddev_pop(col), 9))
        for col in features
    ]
    return [
        (col - mean) / stddev if stddev else F.lit(0.0)
        for col, (mean, stddev) in zip(features, df.agg(*moments).first())
    ]


def _fit_centroids(
    df: DataFrame, features: list[Column], k: int, seed: int
) -> list[list[float]]:
    """Run k-means several times and return the centroids with the lowest training cost.

    Points are first binned into a fine grid and weighted by count. This makes the iteration cost
    independent of the number of borrowers, and the training input independent of partitioning.
    """
    cell = F.array(
        *[F.round(col * _CELLS_PER_STDDEV) / _CELLS_PER_STDDEV for col in features]
    )
    cells = (
        df.groupBy(cell.alias("cell"))
        .count()
        .repartition(_CELL_PARTITIONS, "cell")
        .sortWithinPartitions("cell")
        .select(array_to_vector("cell").alias("features"), "count")
        .persist()
    )

    def fit_kmeans(seed_offset: int) -> tuple[float, list[list[float]]]:
        # Unlike the block solver, the row solver handles fewer distinct points than clusters.
        kmeans = KMeans(k=k, weightCol="count", maxIter=50, tol=0.01, solver="row")
        model = kmeans.setSeed(seed + seed_offset).fit(cells)
        centroids = sorted(
            centroid.round(6).tolist() for centroid in model.clusterCenters()
        )
        return round(model.summary.trainingCost, 3), centroids

    try:
        if cells.count() == 0:
            return [[0.0] * len(features)]
        return min(
            run_concurrently(df.sparkSession, range(_KMEANS_RUNS), fit_kmeans).values()
        )[1]
    finally:
        cells.unpersist()


def segment_borrowers(
    applications: DataFrame, repayments: DataFrame, k: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return each borrower's features and `segment`, numbering segments by ascending loan count."""
    borrowers = materialize(borrower_figures(applications, repayments), "borrowers")
    features = _standardise_features(
        borrowers, [F.log("loans"), F.log("amount"), F.col("late_share")]
    )
    distances = [
        F.struct(
            sum_columns(
                (col - coord) ** 2 for col, coord in zip(features, centroid)
            ).alias("distance"),
            F.lit(segment).alias("segment"),
        )
        for segment, centroid in enumerate(_fit_centroids(borrowers, features, k, seed))
    ]
    return borrowers.withColumn("segment", F.array_min(F.array(*distances))["segment"])
