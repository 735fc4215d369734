"""Column expressions for building chat requests and parsing endpoint responses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldbrief.functions.columns import ColumnOrName, evaluate_once, record
from fieldbrief.functions.jsontext import parse_json_variant, get_variant_string
from fieldbrief.functions.text import strip

# JSON path to the answer for each response format. Only fallback routes may use the last two.
ANSWER_PATHS = {
    "choices": "$.choices[0].message.content",
    "predictions": "$.predictions[0].content",
    "output": "$.output",
}


def build_chat_request(
    user: ColumnOrName, system: ColumnOrName | None = None
) -> Column:
    """Build a request struct with an optional system message followed by one user message."""
    content_by_role = (
        {"user": user} if system is None else {"system": system, "user": user}
    )
    messages = F.array(
        *(
            record(role=F.lit(role), content=text)
            for role, text in content_by_role.items()
        )
    )
    return record(messages=messages)


def parse_chat_response(
    body: ColumnOrName, has_failed: Column, is_fallback: Column
) -> Column:
    """Parse a response body into a struct of ``outcome`` and whitespace-stripped ``answer``.

    The outcome is the ``ANSWER_PATHS`` key that matched, or one of ``failed``, ``bad_json``,
    ``empty_response`` and ``unknown_shape``. For ``unknown_shape``, the answer is the whole body.
    The answer's content does not affect the outcome, even if it starts with "Error".
    """

    def build_result(outcome: str, answer: Column | None = None) -> Column:
        text = F.lit(None).cast("string") if answer is None else answer
        return record(outcome=F.lit(outcome), answer=text)

    def classify_response(response: Column) -> Column:
        def extract_answer(response_format: str) -> Column:
            text = strip(get_variant_string(response, ANSWER_PATHS[response_format]))
            return evaluate_once(
                text,
                lambda answer: F.when(
                    answer != "", build_result(response_format, answer)
                ),
            )

        return F.coalesce(
            F.when(response.isNull(), build_result("bad_json")),
            extract_answer("choices"),
            F.when(~is_fallback, build_result("empty_response")),
            extract_answer("predictions"),
            extract_answer("output"),
            build_result("unknown_shape", strip(body)),
        )

    return F.when(has_failed, build_result("failed")).otherwise(
        evaluate_once(parse_json_variant(body), classify_response)
    )
