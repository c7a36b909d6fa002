"""Tests that the documentation stays in sync with the code."""

import re
from pathlib import Path

from fleetmeter.queries.catalog import QUERIES
from fleetmeter.schemas import FUNCTIONS, INFRASTRUCTURE

ROOT = Path(__file__).parents[1]


def extract_documented_names(filename: str) -> set[str]:
    first_cells = re.findall(
        r"^\| (.*?) \|", (ROOT / "docs" / filename).read_text(), re.MULTILINE
    )
    return set(re.findall(r"`(\w+)`", " ".join(first_cells)))


def test_every_query_is_documented():
    assert extract_documented_names("queries.md") == set(QUERIES)


def test_every_field_is_documented():
    assert extract_documented_names("tables.md") == {
        *FUNCTIONS.fields,
        *INFRASTRUCTURE.fields,
    }


def test_readme_example_runs(spark, tiny_data_dir, tmp_path, monkeypatch, capsys):
    (example,) = re.findall(
        r"```python\n(.*?)```", (ROOT / "README.md").read_text(), re.DOTALL
    )
    monkeypatch.setattr("fleetmeter.session.build_session", lambda: spark)
    exec(
        example.replace("/data/landed", tiny_data_dir).replace(
            "/data/usage", str(tmp_path)
        ),
        {},
    )
    assert "node_cpu_seconds" in capsys.readouterr().out
