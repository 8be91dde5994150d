"""Synthetic, deliberately malformed edge-case rows added to the sample data."""

import json
from datetime import datetime
from decimal import Decimal

from courseloom.defaults import SURNAME
from tests.builders import (
    TWO_PROGRAMMES,
    catalog,
    course,
    groups,
    make_holder,
    make_programme,
    make_semester,
)

LARGE_ID = 9_000_000_000_000
_NOON = datetime(2024, 3, 31, 12)

_EDGE_CASE_VALUES = catalog(
    make_programme(
        " 77.9 ",
        make_semester(
            "1e0",
            mandatory={
                "a": course(
                    LARGE_ID,
                    "Ž" * 101,
                    "99.95",
                    {"P": "-7.9", "P ": None, "PREDUGO": 1},
                ),
                "b": course(
                    f"+{LARGE_ID + 1}",
                    "😀" * 100,
                    -0.05,
                    {"V": {"x": 1}},
                    PMkod="x" * 11,
                ),
                "c": course(
                    "9223372036854775808", '{"ISVU": 1}', "5,5", {"S": "15+15"}
                ),
                "d": course(
                    LARGE_ID + 2, True, "NaN", {"": 2**31}, erasmus="\t3", subjectID=[1]
                ),
                "e": course(
                    LARGE_ID + 3,
                    12.5,
                    ".5",
                    holders=[make_holder("gost", "x" * 101), make_holder(LARGE_ID)],
                ),
                "f": {},
                "g": "no course",
                "h": course(
                    LARGE_ID + 4,
                    nositelji={"1": [], "2": {}, "3": make_holder(3, "A", SURNAME)},
                ),
            },
            elective={"a": course(LARGE_ID, "again")},
        ),
        make_semester(None, {"i": course(LARGE_ID + 5)}),
        make_semester(1, {"a": course(LARGE_ID + 6)}),
        level="x" * 101,
    ),
    make_programme(
        None, make_semester(3, {"j": course(LARGE_ID + 7)}), name=None, level=None
    ),
    {"Info": [], "1": {"obvezni": groups({"k": course(LARGE_ID + 8)})}},
    {"Info": {}},
    None,
    "12",
)

_EDGE_CASE_STRUCTURES = {
    "razina": 7,
    "stray": [
        {"razina": "unseen", "predmeti": {"l": course(LARGE_ID + 9)}},
        [[]],
        None,
    ],
    "s": {
        "p": {
            "٣": {
                "izborni": groups(
                    {"m": course(LARGE_ID + 10, "written first", erasmus=1)}
                ),
                "obvezni": {
                    "x": 1,
                    **groups({"m": course(LARGE_ID + 10, "loaded first", erasmus=2)}),
                },
                "semester": -2,
            },
            "1a": make_semester(
                9, {"n": course(LARGE_ID + 11, preduvjeti=groups({"o": course(1)}))}
            ),
            "Info": {"ISVU": LARGE_ID, "akronim": "PD-I", "razina": {"razina": False}},
        }
    },
    "x": {"nositelji": {"inner": make_holder(LARGE_ID + 1, "wins"), "gone": None}},
    "nositelji": {
        "inner": make_holder(LARGE_ID + 2, "loses"),
        "gone": make_holder(LARGE_ID + 3),
        "text": "12",
    },
}

_TEXTS = [
    json.dumps(_EDGE_CASE_VALUES, ensure_ascii=False),
    json.dumps(_EDGE_CASE_STRUCTURES, indent=1).replace("PD-I", "PD\\u002dI"),
    json.dumps(TWO_PROGRAMMES),
    json.dumps(TWO_PROGRAMMES),
    " \n{ }\t",
    "{} {}",
    '{"a": 1, "\\u0061": 2}',
    '[{"a": 1, "a": 2}]',
    "null",
    " \r\n",
    None,
]

EDGE_CASE_ROWS = {
    "catalog_docs": [
        *[(LARGE_ID + seq, 2023, None, _NOON, text) for seq, text in enumerate(_TEXTS)],
        (LARGE_ID + 100, 1999, "F", None, "{}"),
        (LARGE_ID + 101, 2030, "F", _NOON, "{"),
    ],
    "db_level": [(LARGE_ID, "diplomski")],
    "db_programme": [
        (LARGE_ID + 1, None, "PD-I", None, LARGE_ID + 5),
        (10, 'Q"\\', "PD-I", "", None),
    ],
    "db_semester": [
        (LARGE_ID, 10, -1),
        (LARGE_ID + 1, 10, 1),
        (LARGE_ID + 2, 10, 1),
        (LARGE_ID + 3, LARGE_ID + 1, None),
    ],
    "db_semester_year": [
        (LARGE_ID, LARGE_ID, 2023),
        (LARGE_ID + 1, LARGE_ID + 2, 2023),
        (LARGE_ID + 2, LARGE_ID + 2, 2023),
        (LARGE_ID + 3, LARGE_ID + 3, 2023),
        (LARGE_ID + 4, LARGE_ID + 9, None),
        (LARGE_ID + 5, None, 2023),
    ],
    "db_course": [
        (LARGE_ID + 20, None, None, Decimal("5.0")),
        (101, None, "Seminar", Decimal("5.0")),
    ],
    "db_course_year": [
        (LARGE_ID, LARGE_ID + 20, 2023, None),
        (LARGE_ID + 1, 100, 2023, 4),
        (LARGE_ID + 2, 100, 2023, 4),
        (LARGE_ID + 3, None, 2023, 1),
        (LARGE_ID + 4, LARGE_ID + 20, None, 1),
    ],
    "db_staff": [(LARGE_ID + 20, None, SURNAME, None, None)],
    "db_course_hours": [
        (LARGE_ID, "P", None),
        (LARGE_ID + 2, "P", 1),
        (LARGE_ID + 3, "V", -5),
        (LARGE_ID + 9, "P", 3),
    ],
    "db_course_holder": [
        (LARGE_ID + 2, 7),
        (LARGE_ID + 3, LARGE_ID + 20),
        (LARGE_ID + 4, LARGE_ID + 20),
        (LARGE_ID + 8, 7),
    ],
    "db_semester_course": [
        (LARGE_ID, LARGE_ID, None),
        (LARGE_ID + 2, LARGE_ID + 1, None),
        (LARGE_ID + 2, LARGE_ID + 2, True),
        (LARGE_ID + 3, LARGE_ID + 3, False),
        (LARGE_ID + 7, LARGE_ID + 5, True),
        (LARGE_ID, LARGE_ID + 8, True),
    ],
    "query_timings": [
        (LARGE_ID, LARGE_ID, _NOON, "q", 0.0),
        (LARGE_ID + 1, LARGE_ID, _NOON.replace(minute=1), "q (JSON)", 1.0),
        (LARGE_ID + 1, LARGE_ID, _NOON.replace(minute=1), "q (JSON)", 1.0),
        (
            LARGE_ID + 2,
            LARGE_ID,
            _NOON.replace(minute=1, microsecond=1),
            "q (JSON)",
            2.0,
        ),
        (LARGE_ID + 3, LARGE_ID, _NOON, "q (JSON)", float("nan")),
        (LARGE_ID + 4, LARGE_ID, _NOON, "q", float("inf")),
        (LARGE_ID + 5, LARGE_ID, _NOON, "q (JSON) (JSON)", 1.0),
    ],
}
