"""Compare the distributed regression with an in-memory NumPy least-squares reference."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.evaluation import RegressionEvaluator

from barlytics.errors import NoTrainingRowsError
from barlytics.functions.metrics import r2_score
from barlytics.jobs.modelling import SAMPLE_FEATURES, price_regression
from barlytics.models import backtests
from barlytics.models.regression import PolynomialModel, PolynomialRegression
from barlytics.operators.features import FEATURES, LABEL
from barlytics.operators.report import build_daily_report
from barlytics.plans import regression
from barlytics.plans.files_sql import DAY_BARS_SQL
from barlytics.plans.publishing_sql import REPORT_ETL_LOOKBACK_SQL
from barlytics.plans.reports_sql import DAILY_REPORT_SQL, report_sql
from barlytics.schema import REPORT_COLUMNS
from tests.support import (
    assert_matches_sql,
    assert_rows,
    make_bar,
    make_bars_df,
    day,
    run_sql,
)

CUTOFF = day("2022-12-19")
KEY = ["isin", "datetime"]


def build_design_matrix(pdf, degree=2):
    x = pdf[list(FEATURES)].to_numpy(float)
    quadratic_terms = [
        x[:, i] * x[:, j] for i in range(5) for j in range(i, 5) if degree == 2
    ]
    return np.column_stack([np.ones(len(x)), x, *quadratic_terms])


def reference_predictions(train_pdf, pdf, label=LABEL, degree=2):
    column_norms = np.linalg.norm(build_design_matrix(train_pdf, degree), axis=0)
    return (
        build_design_matrix(pdf, degree)
        / column_norms
        @ np.linalg.lstsq(
            build_design_matrix(train_pdf, degree) / column_norms, train_pdf[label]
        )[0]
    )


def reference_scores(actual, predicted):
    ss_res = float(((actual - predicted) ** 2).sum())
    ss_tot = ((actual - actual.mean()) ** 2).sum()
    r2 = 1 - ss_res / ss_tot if actual.nunique() > 1 else float(ss_res == 0)
    return len(actual), math.sqrt(ss_res / len(actual)), r2 if len(actual) > 1 else None


def assert_valid_holdout(result, report):
    merged_pdf = report.merge(
        result[[*KEY, *result.columns.difference(report.columns)]],
        on=KEY,
        validate="one_to_one",
    )
    train_pdf = merged_pdf[merged_pdf.split == "train"]
    test_pdf = merged_pdf[merged_pdf.split == "test"]
    assert len(merged_pdf) == len(result) == len(report) and len(test_pdf) == -(
        -3 * len(merged_pdf) // 10
    )
    assert merged_pdf.prediction.to_numpy() == pytest.approx(
        reference_predictions(train_pdf, merged_pdf), rel=1e-6, abs=1e-6
    )
    assert set(merged_pdf.r2) == {merged_pdf.r2[0]} and merged_pdf.r2[
        0
    ] == pytest.approx(reference_scores(test_pdf[LABEL], test_pdf.prediction)[2])
    if "sample_prediction" in merged_pdf:
        expected_prediction = reference_predictions(
            train_pdf, pd.DataFrame([SAMPLE_FEATURES], columns=FEATURES)
        )
        assert merged_pdf.sample_prediction.unique() == pytest.approx(
            expected_prediction
        )


@pytest.fixture(scope="module")
def report(tables):
    return (
        run_sql(tables, DAILY_REPORT_SQL)
        .df()
        .assign(day=lambda pdf: pdf.datetime.dt.date)
    )


def make_polynomial_rows(**overrides):
    """Generate synthetic features with a noise-free polynomial label."""
    values = np.random.default_rng(1).uniform(
        [10, 10, 10, 100, 10], [100, 100, 100, 20_000, 100], (200, 5)
    )
    features_pdf = pd.DataFrame(values, columns=FEATURES).assign(**overrides)
    x = features_pdf.to_numpy().T
    return features_pdf.assign(
        **{LABEL: 1 + 0.5 * x[0] + 0.0001 * x[3] + 0.01 * x[1] * x[4]}
    )


def test_model_recovers_known_polynomial_and_round_trips_to_disk(spark, tmp_path):
    train_df = spark.createDataFrame(make_polynomial_rows()).repartition(30)
    pipeline_model = Pipeline(stages=[PolynomialRegression()]).fit(train_df)
    assert RegressionEvaluator(labelCol=LABEL, metricName="r2").evaluate(
        pipeline_model.transform(train_df)
    ) == pytest.approx(1)

    (model,) = pipeline_model.stages
    model.save(str(tmp_path / "model"))
    assert model.predict(SAMPLE_FEATURES) == pytest.approx(45)
    assert PolynomialModel.load(str(tmp_path / "model")).summary == model.summary


@pytest.mark.parametrize(
    "rows",
    [
        make_polynomial_rows(startprice_eur=lambda pdf: pdf.opening_price_eur),
        make_polynomial_rows(daily_traded_volume=0.0, maximum_price_eur=0.1),
        make_polynomial_rows().assign(**{LABEL: 0.1}),
        make_polynomial_rows().head(5),
        make_polynomial_rows().head(1),
    ],
    ids=[
        "collinear",
        "constant features",
        "constant label",
        "fewer rows than terms",
        "one row",
    ],
)
def test_fit_handles_degenerate_inputs(spark, rows):
    train_df = spark.createDataFrame(rows)
    scored_pdf = PolynomialRegression().fit(train_df).transform(train_df).toPandas()
    assert scored_pdf.prediction.to_numpy() == pytest.approx(
        scored_pdf[LABEL].to_numpy(), abs=1e-9
    )


def test_r2_of_constant_labels_and_single_rows(spark):
    rows = [("exact", 0.1, 0.1)] * 3 + [
        ("off", 0.1, 0.1),
        ("off", 0.1, 0.2),
        ("single", 1.0, 2.0),
    ]
    scored_df = spark.createDataFrame(
        rows, "name string, actual double, prediction double"
    )
    assert_rows(
        scored_df.groupBy("name").agg(r2_score()),
        [("exact", 1.0), ("off", 0.0), ("single", None)],
    )


def test_insufficient_data_raises_or_returns_empty_result(spark, tmp_path):
    single_row_df = build_daily_report(make_bars_df(spark, [make_bar()]))
    with pytest.raises(NoTrainingRowsError):
        price_regression(single_row_df, str(tmp_path))
    with pytest.raises(NoTrainingRowsError):
        PolynomialRegression().fit(single_row_df.limit(0))
    assert backtests.scores_by_instrument(single_row_df, CUTOFF).count() == 0
    assert backtests.next_close_forecasts(single_row_df, CUTOFF).count() == 0
    for backtest in (
        backtests.holdout_per_day,
        backtests.walk_forward,
        backtests.cross_validate,
    ):
        assert backtest(single_row_df).count() == 0


def test_label_and_test_share_are_configurable_and_training_rows_are_plotted(
    spark, tmp_path
):
    report_df = build_daily_report(
        make_bars_df(
            spark, [make_bar(f"X{n}", low=float(n), high=n + 20.0) for n in range(10)]
        )
    )
    result_df = price_regression(
        report_df, str(tmp_path), label="maximum_price_eur", test_share=0.5
    )
    train_rows = [
        (actual - 20, actual)
        for (actual,) in result_df.where("split = 'train'").select("actual").collect()
    ]
    assert len(train_rows) == 5
    assert_rows(
        spark.read.parquet(f"{tmp_path}/plot_data").select(
            "minimum_price_eur", "maximum_price_eur"
        ),
        train_rows,
    )


def test_price_regression(spark, tables, report):
    assert_valid_holdout(regression.price_regression(spark, tables).toPandas(), report)


def test_regression_per_day(spark, tables, report):
    result_pdf = regression.regression_per_day(spark, tables).toPandas()
    for date, daily_pdf in report.groupby("day"):
        assert_valid_holdout(result_pdf[result_pdf.datetime.dt.date == date], daily_pdf)


def test_day_regression_job(spark, tables):
    morning_pdf = run_sql(
        tables,
        f"FROM ({report_sql(f'({DAY_BARS_SQL})')}) WHERE datetime::DATE = '2022-12-31'",
    ).df()
    assert_valid_holdout(
        regression.day_regression_job(spark, tables).toPandas(), morning_pdf
    )


def test_lookback_regression_job(spark, tables):
    result_df = regression.lookback_regression_job(spark, tables)
    assert_matches_sql(
        result_df.select(*REPORT_COLUMNS), tables, REPORT_ETL_LOOKBACK_SQL
    )
    morning_pdf = run_sql(
        tables, f"FROM ({REPORT_ETL_LOOKBACK_SQL}) WHERE datetime::DATE = '2022-12-31'"
    ).df()
    assert_valid_holdout(
        result_df.where("split IS NOT NULL OR prediction IS NOT NULL").toPandas(),
        morning_pdf,
    )


def test_coefficients_minimize_rmse(spark, tables, report):
    coefficients_pdf = regression.fit_linear_regression(spark, tables).toPandas()
    optimal_rmse = reference_scores(
        report[LABEL], reference_predictions(report, report)
    )[1]
    assert list(coefficients_pdf.term[[0, 1, 6, 20]]) == [
        "intercept",
        "x0",
        "x0_x0",
        "x4_x4",
    ] and set(coefficients_pdf.n_rows) == {len(report)}
    actual_rmse = reference_scores(
        report[LABEL],
        build_design_matrix(report) @ coefficients_pdf.coefficient.to_numpy(),
    )[1]
    assert [actual_rmse, *coefficients_pdf.rmse.unique()] == pytest.approx(
        [optimal_rmse, optimal_rmse], rel=1e-9
    )


def test_scenarios_are_scored_unless_a_feature_is_missing(spark, tables, report):
    scenarios_pdf = run_sql(tables, "FROM price_scenarios").df()
    predictions = [
        None if math.isnan(value) else value
        for value in reference_predictions(report, scenarios_pdf)
    ]
    assert_rows(
        regression.predict_regression(spark, tables),
        zip(scenarios_pdf.scenario_id, predictions),
        1e-7,
    )


def test_r2_by_instrument(spark, tables, report):
    test_pdf = report.assign(
        fit=reference_predictions(report[report.day < CUTOFF], report)
    )[report.day >= CUTOFF]
    expected = [
        (isin, *reference_scores(instrument_pdf[LABEL], instrument_pdf.fit))
        for isin, instrument_pdf in test_pdf.groupby("isin")
    ]
    assert_rows(regression.r2_by_instrument(spark, tables), expected, 1e-6)


def test_walk_forward(spark, tables, report):
    expected = [
        (
            date,
            len(train_pdf),
            *reference_scores(
                test_pdf[LABEL], reference_predictions(train_pdf, test_pdf)
            ),
        )
        for date, test_pdf in report.groupby("day")
        if len(train_pdf := report[report.day < date]) >= 200
    ]
    assert_rows(regression.regression_walk_forward(spark, tables), expected, 1e-6)


def test_cross_validation(spark, tables, report):
    folds = (report.day.rank(method="dense").astype(int) - 1) % 5
    expected = []
    for fold, test_pdf in report.groupby(folds):
        train_pdf = report[folds != fold]
        for degree in (1, 2):
            scores = reference_scores(
                test_pdf[LABEL],
                reference_predictions(train_pdf, test_pdf, degree=degree),
            )
            expected.append((degree, fold, len(train_pdf), *scores))
    assert_rows(regression.regression_cross_validation(spark, tables), expected, 1e-6)


def test_next_close(spark, tables, report):
    by_instrument = report.sort_values("day").groupby("isin")
    labelled_pdf = report.assign(
        next_day=by_instrument.day.shift(-1),
        next_close=by_instrument.closing_price_eur.shift(-1),
    ).dropna()
    labelled_pdf["fit"] = reference_predictions(
        labelled_pdf[labelled_pdf.next_day < CUTOFF], labelled_pdf, "next_close"
    )
    expected_pdf = labelled_pdf[labelled_pdf.next_day >= CUTOFF][
        [*KEY, "next_day", "next_close", "fit"]
    ]
    assert_rows(
        regression.regression_next_close(spark, tables),
        expected_pdf.itertuples(index=False),
        1e-6,
    )
