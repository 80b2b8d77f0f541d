"""Small edge-case copies of the sample tables with nulls, NaNs, very large keys, skewed groups and special characters.

All edge-case values here, including the malformed texts and files, are synthetic test data.
"""

import random

import pyarrow as pa
import pyarrow.parquet as pq

from tabloom.sources.tables import SCHEMAS

NAN = float("nan")
NON_NULL_COLUMNS = {
    *(
        "step",
        "isfraud",
        "isflaggedfraud",
        "arrived_at",
        "loan_status",
        "file_name",
        "content",
        "piece",
        "embedding",
    ),
    *(
        "study_name",
        "trial_number",
        "trial_state",
        "objectives",
        "started_at",
        "term",
        "onnx_model",
    ),
}
CATEGORIES = [
    "",
    " ",
    "Rent",
    "it's",
    "a.b`c",
    "back\\slash",
    "${system:user.name}",
    "é",
    "line\nbreak",
]
TEXTS = [
    "",
    " \t\r\n",
    "NA",
    '"',
    "ends with a backslash\\",
    '\\"quoted\\", twice ""',
    "\ufeffmarked a\ue000 private",
    "lone\rreturn\r",
    "crlf\r\ninside\n",
    "[UNK] [SEP] ##ing # \x0bvertical\x0cfeed\x85next line",
    "\u212aelvin \u0130stanbul ÉCOLE e\u0301cole 月光 \U0001d400Lake Vale",
    "Lake Vale Lake, Lake Vale2 (C++) C++x C+++ a" + "b" * 150,
]
FILES = [
    "",
    "id,Age",
    '\r\n\r\nID,,Premium Amount\r\n1,x,"2.5"\r\n\r\n+2,,1e3\r\n3.0,,.5\r\n4,, 7\r\n5,,NaN\r\n6,,5.\r\n7,,1d',
    'Customer Feedback\n""\n"""a"",\n\nb"\n \n"NA"\nback\\\n',
    'Age,id,Note\n"12\n",1,a\n1,2\n1,2,3,4\n,,\n-0,9223372036854775807,"x"',
]


def _inject_missing_values(rows, rng):
    for row in rows:
        for column in list(row)[1:]:
            if column not in NON_NULL_COLUMNS and rng.random() < 0.02:
                row[column] = (
                    rng.choice([None, NAN]) if isinstance(row[column], float) else None
                )


def _inject_values(rows, column, values, rng, copies=1):
    for row, value in zip(rng.sample(rows, len(values) * copies), values * copies):
        row[column] = value


def _inject_edge_cases(table_name, rows, rng):
    key_column = next(iter(rows[0]))
    skewed_rows = rng.sample(rows, len(rows) // 3)
    if table_name != "survey_answers":
        _inject_missing_values(rows, rng)
    if table_name in ("survey_answers", "policies", "movie_reviews"):
        template_row = dict(
            next(
                row
                for row in rows
                if not any(value in (None, NAN) for value in row.values())
            )
        )
        for row in skewed_rows:
            row.update(template_row | {key_column: row[key_column]})
    if table_name == "survey_answers":
        _inject_values(skewed_rows, "depression", [0, 1], rng, copies=30)
    elif table_name.startswith("loan_"):
        _inject_values(
            rows, "person_home_ownership", rng.sample(CATEGORIES, 7), rng, copies=3
        )
    elif table_name == "car_listings":
        _inject_values(rows, "brand", CATEGORIES, rng, copies=2)
        _inject_values(rows, "clean_title", ["YES", "yes", "a.b`c", ""], rng, copies=5)
    elif table_name == "policies":
        _inject_values(rows, "premium_amount", [-5.0, 0.0], rng)
        _inject_values(rows, "vehicle_age", [-0.0], rng, copies=5)
    elif table_name == "payments":
        _inject_values(skewed_rows, "namedest", ["M0"], rng, copies=len(skewed_rows))
        _inject_values(rows, "oldbalanceorg", [-12.5, -0.0], rng, copies=5)
    elif table_name == "movie_reviews":
        _inject_values(rows, "text", TEXTS, rng, copies=3)
    elif table_name == "policy_files":
        _inject_values(rows, "content", FILES, rng)
    elif table_name == "entity_terms":
        _inject_values(
            rows,
            "term",
            ["", "Lake", "Lake Vale", "Vale Lake", "C++", "(C++)", "C"],
            rng,
            copies=2,
        )
    elif table_name == "tuning_trials":
        for i, row in enumerate(skewed_rows):
            objectives = [
                {
                    "metric": metric,
                    "direction": direction,
                    "score": rng.choice([None, NAN, *range(-20, 20)]),
                }
                for metric, direction in {
                    "loss": "minimize",
                    "accuracy": "maximize",
                }.items()
            ]
            row.update(study_name="crowded", trial_number=3 * i, objectives=objectives)
    for row in rows:
        row[key_column] = (row[key_column] % 100_000 - 50) * (2**49 + 1)
    return (
        rows + skewed_rows[:200] + skewed_rows[:1] * 300
        if table_name == "payments"
        else rows
    )


def write_edge_case_tables(source, target):
    """Copy every table from ``source`` to ``target`` with edge cases injected."""
    for table_name in SCHEMAS:
        rng, source_table = random.Random(table_name), pq.read_table(
            f"{source}/{table_name}.parquet"
        )
        rows_by_key = {
            row[source_table.column_names[0]]: row for row in source_table.to_pylist()
        }
        rows = _inject_edge_cases(table_name, list(rows_by_key.values()), rng)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, source_table.schema),
            f"{target}/{table_name}.parquet",
        )
