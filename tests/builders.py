"""Builders for small input tables. All names, texts and numbers in the tests are synthetic."""

import datetime
import itertools
import json
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fieldbrief.sources.tables import SCHEMAS

BASE_TIMESTAMP = datetime.datetime(2024, 10, 1, 12, tzinfo=datetime.UTC)

REGIMES = {
    "100%N": "full",
    "N 100%": "full",
    "100%N -BMP": "reduced",
    "100%N_-BMP": "reduced",
    "N Reduced": "reduced",
}
LABELS = {"full": "100%N", "reduced": "N Reduced"}

_ids = itertools.count(1)


def build_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the input table's schema. Omitted columns are null."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    rows = list(rows)
    assert all(set(row) <= set(schema.names) for row in rows)
    return pa.Table.from_pylist(rows, schema)


def build_dataframe(table_name: str, rows: Iterable[dict]) -> DataFrame:
    """Return the result of :func:`build_arrow_table` as a DataFrame."""
    return SparkSession.active().createDataFrame(build_arrow_table(table_name, rows))


def write_source(folder: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables as Parquet. Omitted tables are empty, except ``regime_aliases``."""
    aliases = [
        {"regime_label": label, "regime": regime} for label, regime in REGIMES.items()
    ]
    tables.setdefault("regime_aliases", aliases)
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            build_arrow_table(name, tables.pop(name, [])), folder / f"{name}.parquet"
        )
    assert not tables
    return str(folder)


def trial(
    trial_id: int, state: str | None = "MN", crop: str | None = "Corn", **columns
) -> dict:
    return {"trial_id": trial_id, "state": state, "crop": crop, **columns}


def plot(
    trial_id: int, product="NTC", regime="full", state="MN", crop="Corn", **values
) -> dict:
    """Build a plot row.

    Keywords containing ``__`` are column names; the rest are metrics. ``grain`` aliases ``yield``.
    """
    columns = {
        name if "__" in name else "reading__" + name.replace("grain", "yield"): value
        for name, value in values.items()
    }
    return {
        "plot__id": next(_ids),
        "experiment__id": trial_id,
        "location__state": state,
        "protocol__crop": crop,
        "treatment__product": product,
        "treatment__regime_label": LABELS.get(regime, regime),
        "plot__loaded_at": BASE_TIMESTAMP,
        **columns,
    }


def make_application(
    trial_id: int, product, regime, fertilizer, nutrient, rate, timing=None
) -> dict:
    return {
        "application_id": next(_ids),
        "trial_id": trial_id,
        "product": product,
        "regime_label": LABELS.get(regime, regime),
        "fertilizer": fertilizer,
        "nutrient": nutrient,
        "timing": timing,
        "rate": rate,
    }


def record(trial_id: int, page: int, content: dict | str | None, **columns) -> dict:
    """Build a page record row with a monotonically increasing ``record_id``."""
    text = json.dumps(content) if isinstance(content, dict) else content
    key = {"record_id": next(_ids), "trial_id": trial_id, "page": page}
    return {**key, "record_json": text, "loaded_at": BASE_TIMESTAMP, **columns}


def make_saved_file(
    trial_id: int, name_or_page: int | str, content: str, kind="page", **columns
) -> dict:
    """Build a summary file row from either a file name or a page number."""
    file_name = (
        name_or_page
        if isinstance(name_or_page, str)
        else f"page{name_or_page}_page_summary.txt"
    )
    key = {
        "file_id": next(_ids),
        "trial_id": trial_id,
        "kind": kind,
        "file_name": file_name,
    }
    return {**key, "content": content, "modified_at": BASE_TIMESTAMP, **columns}


def make_benchmark_file(
    page: int, content: dict | str, state="MN", crop="Corn"
) -> dict:
    text = json.dumps(content) if isinstance(content, dict) else content
    file_name = f"page{page}_comparative_metrics.json"
    return {"state": state, "crop": crop, "file_name": file_name, "content": text}


def make_config_files(page: int, **overrides: dict | str | None) -> list[dict]:
    """Build a valid page config, with ``overrides`` adding, replacing or (if None) omitting files."""
    files = {
        "prompt": {"instructions_and_output_structure": {"input_data": {}}},
        "column_metadata": {"column_metadata": [{"name": "pH"}]},
        **overrides,
    }
    return [
        {
            "file_path": f"page{page}/page{page}_{role}.json",
            "content": content if isinstance(content, str) else json.dumps(content),
        }
        for role, content in files.items()
        if content is not None
    ]


def style(name: str, kind="page", prompt="Brief.", **columns) -> dict:
    prompt_fields = {
        "system_message": "You write reports.",
        "instruction": "Merge.",
        "prompt": prompt,
    }
    return {"style": name, "kind": kind, **prompt_fields, **columns}


def make_logged_call(request_id: int, body: dict | str | None, **columns) -> dict:
    """Build a model call row that defaults to a successful call on the primary route."""
    return {
        "call_id": next(_ids),
        "request_id": request_id,
        "trial_id": 1,
        "kind": "report",
        "route": "primary",
        "called_at": BASE_TIMESTAMP,
        "http_status": 200,
        "body": json.dumps(body) if isinstance(body, dict) else body,
        **columns,
    }
