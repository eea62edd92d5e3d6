"""Table schemas and keys.

Two keys recur everywhere:

* COURSE = (code_module, code_presentation): one run of a module.
* ENROL  = COURSE + id_student: one learner on one run.

Raw tables are the export as delivered (text in the columns that may carry
the '?' missing marker).  Typed tables are what the loaders produce.
"""

from __future__ import annotations

from pyspark.sql import types as T

COURSE = ["code_module", "code_presentation"]
ENROL = ["id_student", "code_module", "code_presentation"]

S = T.StringType()
I = T.IntegerType()
L = T.LongType()
D52 = T.DecimalType(5, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Raw extract, column order as delivered.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "courses": _schema(("code_module", S), ("code_presentation", S), ("length_days", I)),
    "assessment_raw": _schema(
        ("code_module", S), ("code_presentation", S), ("id_assessment", L),
        ("assessment_type", S), ("date_due", S), ("weight", S),
    ),
    "student_info": _schema(
        ("code_module", S), ("code_presentation", S), ("id_student", L), ("gender", S),
        ("region", S), ("highest_education", S), ("imd_band", S), ("age_band", S),
        ("num_of_prev_attempts", I), ("studied_credits", I), ("disability", S),
        ("final_result", S),
    ),
    "student_registration": _schema(
        ("code_module", S), ("code_presentation", S), ("id_student", L),
        ("date_registration", S), ("date_unregistration", S),
    ),
    "student_assessment": _schema(
        ("id_assessment", L), ("id_student", L), ("date_submitted", S),
        ("is_banked", I), ("score", S),
    ),
    "student_vle": _schema(
        ("code_module", S), ("code_presentation", S), ("id_student", L),
        ("id_site", L), ("activity_date", I), ("sum_click", I),
    ),
}

RAW_TABLES = list(RAW_SCHEMAS)

# Typed tables, column order as stored.
TYPED_SCHEMAS: dict[str, T.StructType] = {
    "courses": _schema(("code_module", S), ("code_presentation", S), ("length_days", I)),
    "students": _schema(
        ("id_student", L), ("gender", S), ("region", S), ("highest_education", S),
        ("imd_band", S), ("age_band", S), ("disability", S),
    ),
    "registrations": _schema(
        ("id_student", L), ("code_module", S), ("code_presentation", S),
        ("date_registration", I), ("date_unregistration", I), ("final_result", S),
    ),
    "assessments": _schema(
        ("id_assessment", L), ("code_module", S), ("code_presentation", S),
        ("assessment_type", S), ("date_due", I), ("weight", D52),
    ),
    "student_assessments": _schema(
        ("id_assessment", L), ("id_student", L), ("date_submitted", I),
        ("is_banked", I), ("score", D52),
    ),
    "vle_interactions": _schema(
        ("id_student", L), ("code_module", S), ("code_presentation", S),
        ("id_site", L), ("activity_date", I), ("sum_click", I),
    ),
}

TYPED_TABLES = list(TYPED_SCHEMAS)

# Primary keys of the typed tables (the click log has none).
PRIMARY_KEYS: dict[str, list[str]] = {
    "courses": COURSE,
    "students": ["id_student"],
    "registrations": ENROL,
    "assessments": ["id_assessment"],
    "student_assessments": ["id_assessment", "id_student"],
}

# Columns that may never be NULL, per typed table.
REQUIRED_COLUMNS: dict[str, list[str]] = {
    "courses": ["code_module", "code_presentation", "length_days"],
    "students": ["id_student"],
    "registrations": ["id_student", "code_module", "code_presentation"],
    "assessments": ["id_assessment", "code_module", "code_presentation"],
    "student_assessments": ["id_assessment", "id_student", "is_banked"],
    "vle_interactions": [
        "id_student", "code_module", "code_presentation", "id_site", "activity_date",
        "sum_click",
    ],
}

# Declared text widths in characters, per typed table.
TEXT_WIDTHS: dict[str, dict[str, int]] = {
    "courses": {"code_module": 10, "code_presentation": 10},
    "students": {
        "gender": 1, "region": 50, "highest_education": 60, "imd_band": 20,
        "age_band": 20, "disability": 1,
    },
    "registrations": {"code_module": 10, "code_presentation": 10, "final_result": 20},
    "assessments": {"code_module": 10, "code_presentation": 10, "assessment_type": 10},
    "vle_interactions": {"code_module": 10, "code_presentation": 10},
}

# Raw text columns cast to numbers by the loaders: (typed table, column) -> kind.
NUMBER_TEXT_COLUMNS: dict[tuple[str, str], str] = {
    ("assessments", "date_due"): "int",
    ("assessments", "weight"): "decimal",
    ("registrations", "date_registration"): "int",
    ("registrations", "date_unregistration"): "int",
    ("student_assessments", "date_submitted"): "int",
    ("student_assessments", "score"): "decimal",
}

# Declared references: name -> (child table, parent table, columns).
FOREIGN_KEYS: dict[str, tuple[str, str, list[str]]] = {
    "registrations->students": ("registrations", "students", ["id_student"]),
    "registrations->courses": ("registrations", "courses", COURSE),
    "assessments->courses": ("assessments", "courses", COURSE),
    "student_assessments->assessments": ("student_assessments", "assessments", ["id_assessment"]),
    "student_assessments->students": ("student_assessments", "students", ["id_student"]),
    "vle_interactions->courses": ("vle_interactions", "courses", COURSE),
}

DEMOGRAPHIC_COLUMNS = ["gender", "region", "highest_education", "imd_band", "age_band", "disability"]

# Marker the export uses for a missing value in the columns that allow one.
MISSING_MARKER = "?"
