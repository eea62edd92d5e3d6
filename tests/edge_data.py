"""A small hand-made extract with known answers.

All learners, ids and values are made up for the tests.  Rows belong to
DDD 2013J unless stated; learner 1 also takes DDD 2014J; learner 99 clicks
without a registration; AAA 2013J has no registrations.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from coursepulse.schema import RAW_SCHEMAS
from coursepulse.sources.raw import RawTables

COURSES = [("DDD", "2013J", 261), ("DDD", "2014J", 240), ("AAA", "2013J", 268)]

# (id, type, due day or None)
ASSESSMENTS = [(10, "TMA", 25), (11, "Exam", 25), (12, "CMA", 60), (13, "Exam", None), (14, "Exam", 10)]

# learner: (registration day, withdrawal day, result, activity days, clicks per row, submissions)
LEARNERS = {
    1: (-29, None, "Distinction", [0, 0, 27, 28, 84, 150, 168], 3, [(10, 20, "90")]),
    2: (-28, None, "Pass", [122, 129], 1, [(10, 25, "39.9"), (12, 150, "40")]),
    3: (0, None, "Fail", [], 0, []),
    4: (-1, 150, "Withdrawn", [10, 130], 2, [(11, 25, "70")]),
    5: (None, 151, "Withdrawn", [1, 2, 3, 4, 5, 136, 151], 1, [(10, 151, "80")]),
    6: (-60, None, "Fail", [-5], 1, [(14, -1, "39.9")]),
    7: (5, None, None, [123, 144], 1, [(10, 24, None)]),
    8: (-10, None, "Pass", list(range(0, 11)) + [143], 1, [(10, 22, "54.9"), (12, 60, "55")]),
}


def _text(v) -> str:
    return "?" if v is None else str(v)


def edge_extract(spark: SparkSession) -> RawTables:
    info, reg, subs, vle = [], [], [], []
    for sid, (r, u, result, days, clicks, submissions) in LEARNERS.items():
        info.append(("DDD", "2013J", sid, "F", "North", "Edu", "10-20%", "under 35", 0, 60, "N", result))
        reg.append(("DDD", "2013J", sid, _text(r), _text(u)))
        vle += [("DDD", "2013J", sid, 1000 + d, d, clicks) for d in days]
        subs += [(a, sid, _text(day), 0, _text(score)) for a, day, score in submissions]
    info.append(("DDD", "2014J", 1, "F", "North", "Edu", "10-20%", "35 to 54", 0, 60, "N", "Fail"))
    reg.append(("DDD", "2014J", 1, "-40", "?"))
    vle += [("DDD", "2013J", 99, 2000, d, 4) for d in (3, 130)]
    assessments = [("DDD", "2013J", a, kind, _text(due), "20") for a, kind, due in ASSESSMENTS]

    def mk(rows, name):
        return spark.createDataFrame(rows, RAW_SCHEMAS[name])

    return RawTables(
        courses=mk(COURSES, "courses"),
        assessment_raw=mk(assessments, "assessment_raw"),
        student_info=mk(info, "student_info"),
        student_registration=mk(reg, "student_registration"),
        student_assessment=mk(subs, "student_assessment"),
        student_vle=mk(vle, "student_vle"),
    )
