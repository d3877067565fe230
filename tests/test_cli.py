import time

import pyarrow.parquet as pq

from heatledger import Store
from heatledger.cli import (
    ACCESS_KEY_ENV_VAR,
    EXIT_BAD_SETTINGS,
    EXIT_FAILED_CALLS,
    main,
)
from heatledger.schemas import UPDATES
from tests.rows import DAY, response, station, update


def test_nightly_run_with_failed_call_commits_but_exits_with_error(
    spark, folder_of, tmp_path
):
    failed_response = response(1, status=500)
    input_dir = folder_of(
        weather_stations=[station(1, "KAAA")],
        dim_date=[(DAY,)],
        weather_responses=[failed_response],
    )
    store_dir = str(tmp_path / "store")
    assert (
        main(
            [
                "nightly",
                "--input",
                input_dir,
                "--store",
                store_dir,
                "--as-of",
                "2024-04-15",
            ]
        )
        == EXIT_FAILED_CALLS
    )
    assert Store(spark, store_dir).points.count() == 12


def test_missing_or_invalid_settings_fail_fast(spark, tmp_path, monkeypatch):
    monkeypatch.delenv(ACCESS_KEY_ENV_VAR, raising=False)
    nightly_args = ["nightly", "--store", str(tmp_path / "store")]
    assert main(nightly_args) == EXIT_BAD_SETTINGS
    assert main([*nightly_args, "--as-of", "2024-04-15"]) == EXIT_BAD_SETTINGS
    assert (
        main(
            [
                *nightly_args,
                "--as-of",
                "2024-04-15",
                "--service-url",
                "https://weather.invalid",
            ]
        )
        == EXIT_BAD_SETTINGS
    )
    assert (
        main([*nightly_args, "--as-of", "2024-04-15", "--calls-per-run", "0"])
        == EXIT_BAD_SETTINGS
    )
    assert (
        main(["query", "missing_days", "--input", str(tmp_path / "misspelt")])
        == EXIT_BAD_SETTINGS
    )
    assert not (tmp_path / "store").exists()


def test_lists_queries_with_descriptions(capsys):
    assert main(["list"]) == 0
    assert "outages" in capsys.readouterr().out
