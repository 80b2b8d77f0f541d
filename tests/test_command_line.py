import inspect

import pandas as pd
import pytest

from tabloom.__main__ import find_jobs, main


def test_every_job_has_docstring_and_accepts_full_run_settings():
    for job in find_jobs().values():
        assert inspect.getdoc(job)
        inspect.signature(job).bind_partial(**getattr(job, "full_run", {}))


def test_job_applies_settings_and_writes_output(spark, tables, tmp_path):
    main(
        [
            "review_training_batches",
            tables,
            "--output",
            str(tmp_path),
            "--set",
            "batch_size=10",
        ]
    )
    assert (
        pd.read_parquet(tmp_path / "result").slot.max() == 9
        and (tmp_path / "shards" / "_SUCCESS").exists()
    )


def test_unknown_setting_exits_with_error_message(capsys):
    with pytest.raises(SystemExit):
        main(["payment_describe", "anywhere", "--set", "colour=red"])
    assert "colour" in capsys.readouterr().err
