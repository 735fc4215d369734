"""A small synthetic trial dataset full of edge cases: ties, missing data and malformed values."""

import datetime
import json
import math
import random
from collections.abc import Iterator

from fieldbrief import domain
from fieldbrief.domain import REPLICATE_PREFIX as REPLICATE
from fieldbrief.domain import SOIL_TEST_DATE_KEY
from fieldbrief.learning.soil import SOIL_KEYS
from fieldbrief.sources.tables import PLOT_METRICS
from tests import builders as make

TRIALS = range(-2, 70)
STATES = ["MN"] * 8 + ["IA", "IA", "mn", "MN ", "", "a/b%2F+é", "ALL", None]
CROPS = ["Corn"] * 9 + ["Wheat", " Corn", None]
PRODUCTS = ["NTC", "NTC", "NTC", "Azo", "azo", "Åker", "😀 Mix", "～", "ntc", "X_1"]
LABELS = [*make.REGIMES, "Half N"]
LEVELS = [0.1, 0.2, 0.3, 0.30000000000000004, 3.5, 4.2, 30.0, 150.0, 170.0, 0.0, -5.0]
NOT_FINITE = [None, None, math.nan, math.inf, -math.inf]
JSON_VALUES = [
    *(1, 3, 3.0, 4, 4.2, 0, -7, 170, 1e3, " 3.90", "\xa04\n", "+2e1", "007"),
    *(
        "31,200",
        "NaN",
        "12d",
        "1e999",
        ".5",
        "5.",
        "N/A",
        " ",
        "No Rating",
        None,
        True,
        "４",
    ),
]
DATES = [
    *(
        "4/9/2024",
        " 04/09/2024\n",
        "2/29/2024",
        "2/29/2023",
        "13/1/2024",
        "4/9/24",
        "4/9/0924",
    ),
    *(
        "April 9, 2024",
        "mAY 01, 2024",
        "February 30, 2024",
        "April  9, 2024",
        "Apr 9, 2024",
    ),
    *(
        "2024-04-09",
        "4/9/2024, 5/9/2024",
        "October 10, 1582",
        "0/1/2024",
        None,
        20240409,
    ),
]
BROKEN_JSON = [
    *(
        "",
        "{}",
        "[]",
        "null",
        "7",
        '[{"pH": 1}]',
        '{"pH": 1,}',
        '{"pH": 1} x',
        '{"pH": 1}{}',
    ),
    *(
        "{'pH': 1}",
        '{"pH": NaN}',
        '{"pH": 01}',
        '{"pH": "a\tb"}',
        '{"pH": 1',
        '{"pH": 1}]',
    ),
]
TEXT_LINES = [
    *(
        "## Ground Truth",
        "**2. technical understanding:**",
        "SALES-TAKE away 3",
        "é groundtruth",
    ),
    *(
        "Ground Truth is it.",
        "- An item. * Another!",
        "\t• Bullet",
        "-no bullet",
        "",
        " \u2003",
    ),
    *(
        "Yield was 4.20 of 1,000.",
        "YIELD  was 4.20\xa0of 1,000.",
        "pH 07, 0.50 and 3.0? Yes.Yes.",
    ),
    *("Größe 😀 170.\u2028Ground Truth", "1,2345.600 and 0.0, 00"),
    *("\x1fkept\x1f", "ÉTÉ. été."),
]
FILE_NAMES = [
    *(
        f"page{page}_page_summary.txt"
        for page in (*domain.REPORT_PAGES, "03", 1234567890)
    ),
    *(
        "old_page4_page_summary.txt.txt",
        "_draft.txt",
        ".swap.txt",
        "Z é%20.txt",
        "a.TXT",
        "b.md",
    ),
]
REPLIES = [
    {"choices": [{"message": {"content": "\xa0Error bars: é 😀 \n"}}]},
    {"choices": [{"message": {"content": "😀 " * 2600}}]},
    {
        "choices": [{"message": {"content": " "}}, {"message": {"content": "late"}}],
        "output": "o",
    },
    {"choices": [{"message": {"content": 5}}], "predictions": [{"content": " p "}]},
    {
        "choices": {"0": {"message": {"content": "x"}}},
        "predictions": ["p"],
        "output": {"a": 1},
    },
    ' {"result": "x"} ',
    None,
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate the input tables to pass to :func:`tests.builders.write_source`."""
    rng = random.Random(seed)

    def with_duplicates(rows: Iterator[dict]) -> list[dict]:
        unique_rows = list(rows)
        all_rows = unique_rows + rng.choices(unique_rows, k=len(unique_rows) // 5)
        return rng.sample(all_rows, len(all_rows))

    return {
        "trials": list(_generate_trials(rng)),
        "plots": with_duplicates(_generate_plots(rng)),
        "fertilizer_applications": with_duplicates(_generate_applications(rng)),
        "page_records": with_duplicates(_generate_records(rng)),
        "summary_files": list(_generate_summary_files(rng)),
        "model_calls": with_duplicates(_generate_model_calls(rng)),
        "comparative_files": list(_generate_benchmark_files(rng)),
        **_build_reference_tables(),
    }


def _random_timestamp(rng: random.Random) -> datetime.datetime:
    """Return a timestamp within an hour of a UTC month boundary, to expose time zone bugs."""
    month_start = datetime.datetime(
        2024, rng.choice([6, 7, 8, 11]), 1, tzinfo=datetime.UTC
    )
    return month_start + datetime.timedelta(hours=rng.choice([-1, 0, 1]))


def _generate_trials(rng: random.Random) -> Iterator[dict]:
    for trial_id in rng.sample(TRIALS, len(TRIALS) - 5) + [999]:
        plan_columns = ("full_rate", "reduced_rate", "target_stand")
        rates = {name: rng.choice(LEVELS + NOT_FINITE) for name in plan_columns}
        yield make.trial(trial_id, rng.choice(STATES), rng.choice(CROPS), **rates)


def _generate_plots(rng: random.Random) -> Iterator[dict]:
    for trial_id in TRIALS:
        for _ in range(rng.choice([0, 1, 3, 12, 30])):
            state = rng.choice(STATES)
            rates = LEVELS + (NOT_FINITE if state == "IA" else [None])
            plan_columns = (
                domain.FULL_RATE_FIELD,
                domain.REDUCED_RATE_FIELD,
                domain.CUT_PERCENT_FIELD,
            )
            treatment_cuts = [
                None,
                {},
                {"A": None},
                {"B": math.nan, "b": -40.0},
                {"b": -10.0, "B": 1.0},
            ]
            yield make.plot(
                trial_id,
                rng.choice([*PRODUCTS, None]),
                rng.choice([*LABELS, None]),
                state,
                rng.choice(CROPS),
                plot__loaded_at=_random_timestamp(rng),
                experiment__grower_full_name=rng.choice(["A", "a", "", None]),
                **{metric: rng.choice(LEVELS + NOT_FINITE) for metric in PLOT_METRICS},
                **{name: rng.choice(rates) for name in plan_columns},
                **{domain.CUT_BY_TREATMENT_FIELD: rng.choice(treatment_cuts)},
            )


def _generate_applications(rng: random.Random) -> Iterator[dict]:
    for trial_id in TRIALS:
        for _ in range(rng.choice([0, 1, 6, 40])):
            yield make.make_application(
                trial_id,
                rng.choice([*PRODUCTS[:4], None]),
                rng.choice([*LABELS, None]),
                rng.choice(["Urea", "urea", "😀", "～", None]),
                rng.choice(["N", "N", "N", "P", "K", "S", "n", None]),
                rng.choice([0.1, 0.2, 0.3, 0.0, -0.3, 30.0, *NOT_FINITE[1:4]]),
                rng.choice(["Fall", "Spring", "", None]),
            )


def _generate_records(rng: random.Random) -> Iterator[dict]:
    def make_arm_keys(*suffixes: str) -> list[str]:
        arms = [f"{rng.choice(PRODUCTS)}: {rng.choice(LABELS)}" for _ in range(8)]
        return [
            arm + suffix
            for arm in [*arms, ": 100%N", "a:b: 100%N"]
            for suffix in suffixes
        ]

    soil_keys = ["Nitrate (lbs)", *SOIL_KEYS.values()]
    rating_keys = [
        f"Overall {x} Rating {part}" for x in "NPKS" for part in ("Score", "Text")
    ]
    replicate_keys = [
        f"{REPLICATE}{n}_{m}"
        for n in (1, 2, 10, "01")
        for m in ("ID", "Total_Nitrate_lbs", "")
    ]
    near_miss_keys = [f"{REPLICATE}1_x: 100%N_Total_Nitrate_lbs", "Total_Nitrate_lbs"]
    date_keys = ["experiment__planting_date", SOIL_TEST_DATE_KEY, "Results Received"]
    for trial_id in TRIALS:
        keys_by_page = {
            1: [
                domain.FULL_RATE_FIELD,
                domain.REDUCED_RATE_FIELD,
                "{trial_data} }}",
                *date_keys,
            ],
            2: ["Visits"],
            3: soil_keys + rating_keys,
            4: ["N%", "P%", "K%", "S%", "n%"],
            5: make_arm_keys(*(f"_{nutrient}_Total_lb_ac" for nutrient in "NPKS")),
            6: replicate_keys + date_keys + near_miss_keys,
            7: make_arm_keys("", "_", "_stand", "\n"),
            8: ["Visits"],
            9: make_arm_keys("_Fresh_Weight_Diff_g", "_Percent_Diff"),
            10: make_arm_keys("_N_Percent", "_P_Percent") + ["N_Site_Average"],
            11: ["Visits"],
            16: make_arm_keys("_yield", "_yeild", "_moisture"),
        }
        for page, keys in keys_by_page.items():
            content = None
            for _ in range(rng.choice([0, 1, 1, 1, 2, 3])):
                sampled_keys = [key for key in keys if rng.random() < 0.9]
                values = JSON_VALUES[: rng.choice([13, None])]
                new_content = {
                    key: rng.choice(DATES if key in date_keys else values)
                    for key in sampled_keys
                }
                content = rng.choice(
                    [new_content] * 8 + [content, rng.choice(BROKEN_JSON)]
                )
                yield make.record(
                    trial_id, page, content, loaded_at=_random_timestamp(rng)
                )


def _generate_summary_files(rng: random.Random) -> Iterator[dict]:
    for trial_id in TRIALS:
        for kind in domain.KINDS:
            for name in rng.sample(
                FILE_NAMES, rng.choice([0, 1, 1, 4, len(FILE_NAMES)])
            ):
                lines = rng.choices(
                    TEXT_LINES, k=rng.choice([0, 1, 8, 8, 8, 8, 20, 20, 20, 450])
                )
                content = "".join(
                    line + rng.choice(["\n", "\r\n", "\r", " "]) for line in lines
                )
                yield make.make_saved_file(
                    trial_id, name, content, kind, modified_at=_random_timestamp(rng)
                )


def _generate_model_calls(rng: random.Random) -> Iterator[dict]:
    for _ in range(500):
        yield make.make_logged_call(
            rng.randrange(150),
            rng.choice(REPLIES * 5 + BROKEN_JSON),
            trial_id=rng.randrange(12),
            kind=rng.choice(["report", "report", "page"]),
            route=rng.choice(["primary", "primary", "fallback", "fallback", "other"]),
            called_at=_random_timestamp(rng),
            latency_ms=rng.choice([None, 5, 2**31 - 1]),
            http_status=rng.choice([200] * 6 + [429, 500, None]),
            error=rng.choice([None] * 8 + ["timed out", ""]),
        )


def _generate_benchmark_files(rng: random.Random) -> Iterator[dict]:
    keys = [
        "avg_full_rate_n_applied",
        "avg_percent_of_n_reduced",
        "a: {comparative_data}",
    ]
    keys += [f"Regional_Avg_{key}" for key in ("pH", "OM (%)", "Nitrate (lbs)", "")]
    cohorts = [
        ("MN", "Corn"),
        ("IA", "Corn"),
        ("MN ", "Corn"),
        ("MN", " Corn"),
        ("é%", "x"),
    ]
    for state, crop in cohorts:
        for page in (0, 1, 2, 3, 4, 5, 6, 8, 9, 11, 16):
            pairs = ((key, rng.choice(JSON_VALUES[:16])) for key in keys + keys[1:5])
            json_fields = ", ".join(
                f"{json.dumps(key)}: {json.dumps(value)}" for key, value in pairs
            )
            is_valid = page in (1, 3, 8) or rng.random() < 0.6
            content = (
                f"{{{json_fields}}}\n" if is_valid else rng.choice(BROKEN_JSON[:7])
            )
            yield make.make_benchmark_file(page or "07", content, state, crop)


def _build_reference_tables() -> dict[str, list[dict]]:
    def make_prompt(inputs: object) -> dict:
        return {
            "role": "a: {b}",
            "instructions_and_output_structure": {"input_data": inputs},
        }

    populated_prompt = make_prompt(
        {"page_data": {"a": 1}, "key_metrics_threshold_info": {"b": None}, "c": 1.5}
    )
    configs = [
        *make.make_config_files(1, prompt=populated_prompt, metrics={}),
        *make.make_config_files(2, column_metadata=None),
        *make.make_config_files(
            3,
            prompt=populated_prompt,
            metrics="{",
            metrics_threshold={"pH": {"low": 6}},
        ),
        *make.make_config_files(4, column_metadata={}, metrics={"a": None}),
        *make.make_config_files(
            5, column_metadata={"column_metadata": {"not": "a list"}}
        ),
        *make.make_config_files(6, metrics=""),
        *make.make_config_files(7, prompt=make_prompt([])),
        *make.make_config_files(8, prompt={}),
        *make.make_config_files(9, column_metadata="[]"),
        *make.make_config_files(10, column_metadata={"column_metadata": None}),
        *make.make_config_files("016"),
        {"file_path": "page12/deep/_notes", "content": ""},
        {"file_path": "page13", "content": "a file, not a folder"},
    ]
    templates = {
        1: (
            "{{{trial_data}}}: {comparative_data}",
            [SOIL_TEST_DATE_KEY, None, "absent"],
            5,
            40,
        ),
        2: ("{trial_data} { {comparative_data}", [], None, None),
        3: ("{trial_data}{trial_data} {{trial_data}} 100%N $1", None, None, 30),
        4: ("", ["N%", "P%", "K%", "S%", "n%"], 20, None),
        5: ("{grower}", None, None, None),
        6: ("{{trial_data} {comparative_data}", None, 1, 1),
        8: ("{trial_data}", ["Visits"], None, None),
    }
    bounds = {
        "tissue_n": (1, 3.5, 4.2),
        "tissue_p": (1, 0.3, math.inf),
        "tissue_k": (1, math.nan, None),
        "soil_nitrate": (1, 30.0, None),
        "stand": (1, 500.0, 600.0),
        "moisture": (-1, None, 30.0),
        "n_rate": (0, 0.0, None),
    }
    return {
        "config_files": configs,
        "comparison_templates": _rows_from_mapping(
            templates, "page template dropped_keys min_words max_words"
        ),
        "metric_catalog": _rows_from_mapping(bounds, "metric direction lo hi"),
        "report_styles": [
            make.style(
                "marketing",
                prompt='"½" \\ {x}\n',
                dropped_sections=["ground_truth", None],
            ),
            make.style("briefing", prompt="", dropped_sections=["other"]),
            make.style("comparison_verdict", "comparison"),
            make.style("unused", "letter"),
        ],
    }


def _rows_from_mapping(values_by_key: dict, columns: str) -> list[dict]:
    return [
        dict(zip(columns.split(), (key, *values)))
        for key, values in values_by_key.items()
    ]
