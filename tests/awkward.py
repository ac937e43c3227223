"""Hand-written input tables in which nearly every row is an edge case.

All content is synthetic test data, including the deliberately malformed CSV text and the
markup injection payloads.
"""

from datetime import datetime

from yearloom.plans.emissions.metrics import PER_CAPITA, POPULATION, TOTAL
from yearloom.sources import schemas

MT = TOTAL.series
PC = PER_CAPITA.series
NAN = float("nan")


def make_case_record(country, iso3, year, **counts):
    return {"country": country, "iso3": iso3, "year": year, **counts}


def make_csv_record(country, year, **counts):
    """Build a raw CSV line from the given fields without quoting or escaping them."""
    return ",".join(
        [
            country,
            "AA",
            "NA",
            year,
            *(counts.get(name, "") for name in schemas.CASE_COUNTS),
        ]
    )


def delivery(file_id, month, *records):
    header = ",".join([*schemas.CASE_KEYS, *schemas.CASE_COUNTS])
    received_at = datetime(2025, month, 1)
    return [
        (file_id, line_no, received_at, text)
        for line_no, text in enumerate([header, *records], start=1)
    ]


def release(obs_id, economy, series, period, value, released_at, received_at=None):
    timestamps = datetime.fromisoformat(released_at), datetime.fromisoformat(
        received_at or released_at
    )
    return obs_id, economy, series, period, value, *timestamps


CASES_WIDE = [
    make_case_record("Avelund", "AAA", 1994, new_sp_m014=100, new_sp_f014=50),
    make_case_record(
        "Avelund", "AAA", 1995, new_sp_m014=10, newrel_f65=1, new_sp_f65_late=2
    ),
    make_case_record(
        "Avelund", "AAA", 1995, new_sp_m014=10, newrel_f65=1, new_sp_f65_late=2
    ),
    make_case_record("Avelund", "AAA", 2015, newrel_u=4, new_sp_f65=3),
    make_case_record("Avelund", "AAA", 2021, new_oth=9),
    make_case_record("Avelund\u00a0", "AAA", 2000, new_sn_f1524=-3, new_sn_m1524=3),
    make_case_record("\t Avelund\n", None, 2000, new_ep_m65=1),
    make_case_record("Only sexless", "BBB", 2000, new_oth=90),
    make_case_record("*", "CCC", 2016, new_sp_m014=60),
    make_case_record("\U0001f30d", "DDD", 2001, new_sp_m014=20),
    make_case_record("\uff21", "EEE", 2001, new_sp_m014=20, new_sp_f014=0),
    make_case_record("", "FFF", 2002, new_sp_m014=5),
    make_case_record(" ", "WLD", 2002, new_sp_m014=7),
    make_case_record("Silent", "GGG", 2003),
    make_case_record(None, "ZZZ", 2003, new_sp_m014=500),
    make_case_record("Undated", "AAA", None, new_sp_m014=500),
    make_case_record(None, None, None),
]

_BAD_COUNTS = [
    "<5",
    "1.5",
    "1.00",
    "1234567890",
    " 1",
    "+1",
    "na",
    "-",
    "\u0663",
    '"1,0"',
]
CASE_CSV_LINES = [
    *delivery(
        1,
        1,
        make_csv_record(
            "Avelund", "1995", new_sp_m014="12.0", new_sp_f014='"007"', newrel_u="-2"
        ),
        make_csv_record(
            "Avelund", '"1995.0"', new_sp_m014='"N/A"', new_sp_f014='""', new_oth="None"
        ),
        make_csv_record(
            '"Comma,NA, ""and"" 1.0"', "2000", new_sp_m65="999999999", new_sn_m65="NaN"
        ),
        make_csv_record(" padded\\", "2000", new_sp_m65="1", new_sp_f65_late="NULL"),
        make_csv_record('"#\x00hash"""', "2000", new_sp_m65="1"),
        make_csv_record('""""', "2000", new_sp_f65="-0.0"),
        make_csv_record('"NULL"', "2000", new_sp_m65="3"),
        make_csv_record("null", "NA", new_sp_m65="3"),
        "",
        " ",
    ),
    *delivery(
        2,
        6,
        *(make_csv_record("Bad number", "2000", new_oth=text) for text in _BAD_COUNTS),
        make_csv_record("Bad year", "2009/10"),
        make_csv_record('Stray "quote', "2000"),
        make_csv_record('"Closed"early', "2000"),
        make_csv_record('"Never closed', "2000"),
        make_csv_record("Too long", "2000") + ",",
        make_csv_record("Too short", "2000")[:-1],
        make_csv_record('"' + 'long "" ' * 5_000 + '"', "2001", new_sp_m014="2"),
    ),
    *delivery(3, 12),
    (4, 2, datetime(2025, 1, 2), make_csv_record("Slow file", "2001", new_sp_m014="1")),
    (
        4,
        3,
        datetime(2025, 11, 30),
        make_csv_record("Slow file", "2001", new_sp_m014="1"),
    ),
]

CASE_VIEWS = [
    (1,),
    (2, [], None),
    (3, None, []),
    (4, ["Avelund", "Avelund", None, "avelund"], ["m", None, "m"], 1900, 2100),
    (5, ["*"], None, None, 2020),
    (6, [None], [None]),
    (7, None, None, 2015, 1995),
]

INDICATOR_YEARS = ["yr2015", "yr2016", "yr2019", "yr2020", "yr2021", "yr2024", "yr2025"]
INDICATOR_WIDE = [
    ("AAA", MT, 0.0, 8.0, None, 10.0, 11.0, 14.0),
    ("AAA", MT, None, 8.0, NAN, None, 13.0),
    ("AAA", PC, 1.0, 1.0, 1.0, 1.0, 1.5, 2.0, NAN),
    ("BBB", MT, 0.1, 0.1, 0.1, 0.1),
    ("BBB", PC, None, None, None, 4.0, 5.0),
    ("CCC", MT, -4.0, 4.0, None, None, 12_000.5),
    ("DDD", MT, 4.0, None, None, None, 12.0),
    ("DDD", MT, 4.0, None, None, None, 12.0),
    ("DDD", PC, None, None, None, None, 0.0),
    ("EEE", PC, None, None, None, None, 1234.125),
    ("FFF", MT, NAN, NAN),
    ("GGG", MT, None, None, None, None, 7.0),
    ("GGG", MT.lower(), 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0),
    ("HHH", MT, None, None, None, None, None, 2.5),
    ("WLD", MT, 100.0, 100.0, 100.0, 100.0, 100.0, 100.0, 100.0),
    ("ZZZ", MT, None, None, None, None, 30.0),
    (None, MT, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0),
    ("AAA", POPULATION.series, 350.0, None, None, None, 0.0),
    ("AAA", None, 1.0),
    (None, None),
]

ECONOMIES = [
    ("AAA", "Avelund", False, "R1", "I4"),
    ("BBB", "Mirk Station", None, "RP", "I1"),
    ("CCC", "Twin", False, "R9", ""),
    ("DDD", "Twin", False, "R2", "I4"),
    ("EEE", "", False, " ", "I0"),
    ("FFF", "Valueless", False, "RN", "IX"),
    ("GGG", None, False, "*", None),
    ("HHH", ' "Quoted", élan\nline ', False, "RN", "I3"),
    ("WLD", "World", True, "", ""),
    ("OUT", "Not in the extract", False, None, "I2"),
]

REGION_LABELS = [
    ("R1", "Northreach"),
    ("R2", "Northreach"),
    ("RP", "Polar Stations"),
    ("RN", None),
]
INCOME_LABELS = [
    ("I1", "Low tier"),
    ("I3", "Upper middle tier"),
    ("I4", "High tier"),
    ("I0", None),
]

EMISSION_VIEWS = [
    (1,),
    (2, [], [], "co2_per_capita", None, []),
    (3, ["Northreach", "Northreach", None], ["High tier", "High tier"], None, 2020),
    (4, [None], None, "co2_total", 2021, ["Twin", "Twin", None, "World"]),
    (5, None, [None]),
    (6, None, None, "CO2_TOTAL"),
    (7, None, None, "co2_total", 1800, ["Avelund"]),
    (8, ["*", " ", "R9"], None, "co2_total"),
    (9, None, ["", "Low tier"], "co2_per_capita", 2021),
    (10, ["Polar Stations"], None, "co2_total"),
]

INDICATOR_FEED = [
    release(1, "AAA", MT, "YR2020", 20.0, "2025-01-01"),
    release(1, "AAA", MT, "YR2020", 20.0, "2025-01-01"),
    release(2, "AAA", MT, "2020", 20.0, "2025-02-01", "2025-02-02"),
    release(4, "AAA", MT, "YR2020", 22.0, "2025-03-01", "2025-07-01"),
    release(3, "AAA", MT, "YR2020", 21.0, "2025-03-01", "2025-06-30 23:59:59.999999"),
    release(5, "AAA", MT, "YRYR20YR20", 19.0, "2025-01-15", "2026-05-01"),
    release(6, "AAA", PC, "YR2021", None, "2025-08-01"),
    release(7, "AAA", PC, "YR2021", NAN, "2025-09-01"),
    release(8, "AAA", PC, "YR2021", 9.0, "2025-07-15", "2026-06-01"),
    release(9, "GGG", MT, "YR2021", NAN, "2025-05-01"),
    release(10, "NEW", MT, "0001", 1.0, "2025-05-01", "2025-05-02 00:00:00.000001"),
    release(11, "NEW", MT, "2030", None, "2026-02-01"),
    release(12, "WLD", MT, "YR2020", 1.0, "2025-05-01"),
    release(13, "CCC", "OTHER", "YR2020", 1.0, "2025-05-01"),
    release(14, "HHH", MT, "YR2020", -0.0, "2025-05-01"),
    release(15, "HHH", MT, "YR2020", 0.0, "2025-05-02"),
    release(18, "BBB", PC, "YR2020", 40.0, "2025-05-01"),
    release(16, None, MT, "YR2020", 1.0, "2025-05-01"),
    release(17, "AAA", None, "YR2020", 1.0, "2025-05-01"),
    *(
        release(20 + offset, "AAA", MT, period, 1.0, "2026-03-29 01:30")
        for offset, period in enumerate(
            [
                "yr2019",
                "YR2019Q3",
                "YR",
                "",
                None,
                "2019\n",
                " 2019",
                "YYRR2019",
                "\u0662019",
            ]
        )
    ),
    release(1, "AAA", MT, "YR2020", 20.0, "2025-01-01"),
]

COURSE_WEEKS = [
    (
        5,
        1,
        1,
        "Maps + Sets in Depth",
        "a\nb",
        ["a", "b", "c"],
        [["P", "Easy", "http://x.test"]],
    ),
    (2, 1, 2, "two  spaces here", "", [None, "<b>&"], []),
    (9, 1, 2, "Pasted later", None, [None], [["Hidden", "Hard", "#"]]),
    (
        3,
        1,
        8,
        None,
        None,
        [],
        [None, [], ["Short"], ["A", "B", "javascript:run()", "extra"]],
    ),
    (4, 2, None, "No\u00a0number at all here", None, None, None),
    (6, 3, 12, "<script>", None, ["", "", "x"], [[None, None, None]]),
    (7, -4, -2, "", None, ["only"], None),
]

_SESSION_ITEM = {
    "subject": "S",
    "concept": "C",
    "title": 'T "q" \\',
    "url": "https://x.example/?a=1&b=2",
}
COURSE_SESSIONS = [
    (
        8,
        1,
        1,
        "First",
        "line\r\nbreak\u2028",
        "s",
        "p",
        [_SESSION_ITEM],
        [_SESSION_ITEM, _SESSION_ITEM],
        ["a", None, "a"],
    ),
    (
        3,
        1,
        2,
        "",
        None,
        None,
        None,
        None,
        [None, {}, {"concept": ""}, {"concept": " "}],
        [],
    ),
    (4, 1, 2, "Repeated number", None, None, None, [], None, ["hidden"]),
    (5, 5, None, "No number", None, None, None, [None], [], None),
    (6, 5, 7),
]

SAMPLE_FILES = [
    (
        1,
        "pay",
        '\ufeffa.b,"c ""d"", e",a.b\r\n.2,007,"NA"\r\n\r\n-5.,-1,\r\n1,2\r\n1,2,3,4',
    ),
    (2, "pay", 'x,y\n1e3,"1"\n"open,2\nst"ray,3\n-,123456789012345678\n.,None\n'),
    (3, "pay", 'one\n1234567890123456789\n\n""\n'),
    (4, "pay", "header,only,,NA"),
    (5, "pay", '"bad header\n1'),
    (6, "pay", "\nlate,header\n1,2"),
    (7, "pay", ""),
    (8, "pay", None),
    (9, "pay", "\ufeff"),
    (10, "pay", "x\n 1\n\u0661\n1.2.3\n\ufeff2"),
]

TABLES = {
    "cases_wide": (schemas.case_schema(), CASES_WIDE),
    "indicator_wide": (schemas.indicator_schema(INDICATOR_YEARS), INDICATOR_WIDE),
    **{
        name: (schemas.TABLE_SCHEMAS[name], records)
        for name, records in {
            "case_csv_lines": CASE_CSV_LINES,
            "case_views": CASE_VIEWS,
            "indicator_feed": INDICATOR_FEED,
            "economies": ECONOMIES,
            "region_labels": REGION_LABELS,
            "income_labels": INCOME_LABELS,
            "emission_views": EMISSION_VIEWS,
            "course_weeks": COURSE_WEEKS,
            "course_sessions": COURSE_SESSIONS,
            "sample_files": SAMPLE_FILES,
        }.items()
    },
}
