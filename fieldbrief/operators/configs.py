"""Parse and validate each page's configuration: prompt, column metadata and thresholds."""

import hashlib
import uuid

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from fieldbrief.functions.jsontext import serialize_json, load_object

# Each ``pageN`` directory contains ``pageN_<role>.json`` for these roles. The thresholds file is
# optional and has two accepted names; the first one present is used.
PROMPT_ROLE = "prompt"
METADATA_ROLE = "column_metadata"
THRESHOLD_ROLES = ("metrics_threshold", "metrics")

# JSON path of the prompt's input object, and the keys the inputs are inserted under.
INPUT_PATH = ("instructions_and_output_structure", "input_data")
RECORD_KEY = "page_data"
METADATA_KEY = "column_metadata"
THRESHOLDS_KEY = "key_metrics_threshold_info"

_VALIDATION_RESULT_SCHEMA = pa.struct(
    {
        "status": pa.string(),
        "metadata_columns": pa.int32(),
        "threshold_keys": pa.int32(),
        "before_record": pa.string(),
        "after_record": pa.string(),
        "config_digest": pa.string(),
    }
)


def page_configs(config_files: DataFrame) -> DataFrame:
    """Return one validated row per page directory, so an invalid file fails only its own page.

    When ``status`` is ``ok``, ``before_record`` and ``after_record`` hold the rendered prompt's
    prefix and suffix. Inserting a record is then a string concatenation in the JVM, and Python
    processes only one row per page. ``config_digest`` changes with the rendered prompt, but ignores
    JSON formatting and key order.
    """
    page = F.regexp_extract("file_path", "^page([1-9][0-9]{0,8})/", 1).try_cast("int")

    def get_config_file(role: str) -> Column:
        path = F.format_string(f"page%1$s/page%1$s_{role}.json", "page")
        return F.max(
            F.when(F.col("file_path") == path, F.struct("file_path", "content"))
        )

    @F.arrow_udf(from_arrow_type(_VALIDATION_RESULT_SCHEMA))
    def validate_configs(configs: pa.Array) -> pa.Array:
        return pa.array(
            [_validate_page_config(**config) for config in configs.to_pylist()],
            _VALIDATION_RESULT_SCHEMA,
        )

    thresholds_file = F.coalesce(*map(get_config_file, THRESHOLD_ROLES))
    return (
        config_files.withColumn("page", page)
        .where("page IS NOT NULL")
        .groupBy("page")
        .agg(
            get_config_file(PROMPT_ROLE)["content"].alias("prompt"),
            get_config_file(METADATA_ROLE)["content"].alias("metadata"),
            thresholds_file["content"].alias("thresholds"),
            thresholds_file["file_path"].alias("thresholds_path"),
        )
        .withColumn(
            "checked", validate_configs(F.struct("prompt", "metadata", "thresholds"))
        )
        .withColumn("template", F.expr("if(checked.status = 'ok', prompt, NULL)"))
        .select("page", "thresholds_path", "template", "checked.*")
    )


def _validate_page_config(
    prompt: str | None, metadata: str | None, thresholds: str | None
) -> dict:
    if prompt is None or metadata is None:
        return {"status": "missing_file"}
    template = load_object(prompt)
    parsed_metadata = load_object(metadata)
    parsed_thresholds = {} if thresholds is None else load_object(thresholds)
    if template is None or parsed_metadata is None or parsed_thresholds is None:
        return {"status": "bad_json"}
    if not template:
        return {"status": "empty_prompt"}

    inputs = template
    for key in INPUT_PATH:
        inputs = inputs.get(key)
        if not isinstance(inputs, dict):
            return {"status": "no_input_data"}

    placeholder = uuid.uuid4().hex
    column_metadata = parsed_metadata.get(METADATA_KEY, [])
    inputs.update({RECORD_KEY: placeholder, METADATA_KEY: column_metadata})
    if parsed_thresholds:
        inputs[THRESHOLDS_KEY] = parsed_thresholds
    prefix, suffix = serialize_json(template).split(f'"{placeholder}"')
    inputs[RECORD_KEY] = None
    return {
        "status": "ok",
        "metadata_columns": (
            len(column_metadata) if isinstance(column_metadata, list) else 0
        ),
        "threshold_keys": len(parsed_thresholds),
        "before_record": prefix,
        "after_record": suffix,
        "config_digest": hashlib.sha256(
            serialize_json(template, sort_keys=True).encode()
        ).hexdigest(),
    }
