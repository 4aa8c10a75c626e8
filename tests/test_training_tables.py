"""Tests that models trained together share a single training data preparation step."""

from dataclasses import replace
from functools import partial

import numpy as np
import pytest

from meterflow.forecasting import sequences
from meterflow.forecasting.network import Network
from meterflow.forecasting.supervised import FEATURES, hold_back
from meterflow.plans import forecasting
from meterflow.sources.files import materialize
from meterflow.sources.tables import Tables
from tests.support import add_file, assert_same_rows, ts_at, hourly_rows

HOURS, TEST_DAYS = 700, 10


@pytest.fixture
def inputs(tmp_path) -> str:
    input_dir = tmp_path / "in"
    for meter_id in (1, 2):
        loads = [meter_id + hour % 24 / 10 + hour % 11 / 7 for hour in range(HOURS)]
        add_file(input_dir, "consumption_hourly", hourly_rows(loads, meter_id))
    weather = [
        {"station_id": 1, "ts": ts_at(hour), "tavg_c": float(hour % 30)}
        for hour in range(HOURS)
    ]
    add_file(input_dir, "weather_hourly", weather)
    return str(input_dir)


@pytest.fixture
def preparations(monkeypatch) -> list:
    """Return a list that records each call to build supervised rows from the fact tables."""
    calls, original = [], forecasting.supervised_rows
    monkeypatch.setattr(
        forecasting,
        "supervised_rows",
        lambda *args, **kwargs: calls.append(1) or original(*args, **kwargs),
    )
    return calls


def test_sequence_rows_match_between_materialized_and_fact_tables(spark, inputs):
    source = forecasting.make_source_from_facts(Tables(spark, inputs), TEST_DAYS)
    expected = source(sequences.sequence_rows)
    actual = sequences.build_sequence_rows_from_stored(
        materialize(source(partial(hold_back, percent=10)))
    )
    assert sorted(actual.columns) == sorted(expected.columns)
    assert_same_rows(actual.select(*expected.columns), expected)


def test_early_stopping_prepares_training_data_once_for_both_networks(
    spark, inputs, preparations
):
    configs = (forecasting.PATIENT_TRAINING, forecasting.PATIENT_SEQUENCE_TRAINING)
    single_epoch_configs = (replace(config, max_epochs=1) for config in configs)
    epochs_df = forecasting.forecast_early_stopping(
        spark, inputs, TEST_DAYS, *single_epoch_configs
    )
    counts = sorted(epochs_df.select("model", "fit_rows", "validation_rows").collect())
    assert counts == [("nonlinear", 524, 60), ("sequence", 210, 38)]
    assert len(preparations) == 1


def test_model_selection_prepares_training_data_once_for_all_models(
    spark, inputs, preparations
):
    assert (
        forecasting.forecast_model_selection(spark, inputs, test_days=TEST_DAYS).count()
        == 8
    )
    assert len(preparations) == 1


def test_predict_strip_matches_predict_sequences():
    rng = np.random.default_rng(1)
    look_back = sequences.LOOK_BACK
    network = Network.untrained(
        look_back * len(FEATURES), sequences.SEQUENCE_TRAINING_CONFIG
    )
    network.layers()[-1][:] = 0.5
    timesteps = rng.normal(size=(look_back + 20, len(FEATURES)))
    sliding_windows = np.stack(
        [timesteps[start : start + look_back] for start in range(20)]
    )
    assert sequences.predict_strip(network, timesteps) == sequences.predict_sequences(
        network, sliding_windows
    )
    assert len(sequences.predict_strip(network, timesteps[:look_back])) == 0
