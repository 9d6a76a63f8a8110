"""A full set of synthetic input tables built from edge-case values, many deliberately malformed."""

from __future__ import annotations

import random
from datetime import date, timedelta

from tests import rows

TITLES = [
    "Senior Data Engineer",
    "Data Analyst",
    "DATA ANALYST",
    "Data Analyst / Data Engineer",
    "Lead Data Scientist",
    "MLOps Engineer",
    " mlops  engineer\n",
    "Data  Analyst",
    "Data\xa0Analyst",
    'Chargé de "données"',
    "\t",
    "",
    None,
]
LOCATIONS = [
    "Austin, Texas",
    "Austin,Texas",
    "  Austin\x1f,\tTexas\n",
    "\xa0Austin\N{EM SPACE},\x85Texas\N{IDEOGRAPHIC SPACE}",
    "Austin, Texas\N{ZERO WIDTH SPACE}",
    "Multiple Locations, Ohio",
    ", Ohio",
    "Albany, New York",
    "Multiple Locations",
    "Annex, Dayton, Ohio",
    "Dayton, ohio",
    "Dayton, OH",
    "Dayton,",
    " ",
    "",
    None,
]
DESCRIPTIONS = [
    "Python and SQL required.",
    "python AND sql, REQUIRED",
    "Power BI, Excel and reporting.\r\nR&D in PL/SQL.",
    'Machine-learning on "AWS" \\ with Spark; machine learning too.\r',
    "Excellent JavaScript, NoSQL and Python3 on a résumé_2.",
    " report report python 統計 \U0001d400sql ",
    "the and of",
    "Long text. " * 3000 + "Tableau",
    "N/A",
    "",
    None,
]
TIMES = [
    "2024-03-01T00:00:00.0000",
    "2024-03-01 23:30:00-05:00",
    "2024-03-01",
    "2023-12-31T23:59:59Z",
    "2024-02-29 08:00:00.5+09",
    "2024-02-30",
    "2024-03-01T24:00:00",
    "2024-03-01T10:00",
    "2024-03-01 junk",
    " 2024-03-01",
    "2024-03-01\n",
    "03/01/2024",
    "",
    None,
]
SALARIES = [
    "70000",
    "70000.0",
    "90000.55",
    "31.10",
    "0",
    "999999999999",
    "123456",
] * 2 + [
    "1234567890123",
    "1.234",
    "5.",
    "-1",
    "$70,000",
    "NaN",
    "70000\n",
    "٧٠",
    "",
    None,
]
CODES = [
    '[{"Code":"GA"},{"Code":"GB"}]',
    '[{"Code":"GA"}]',
    '[{"Code":"G\\u0041"}]',
    '[{"Code":"GA"}',
    '{"Code":"1","Name":""}',
    '{ "Name": "x", "Code": 2 }',
    '{"Code":null}',
    '{"Code":"01"}',
    '{"Code":"1"} junk',
    '["GA"]',
    '"6"',
    "3",
    "1.0",
    "true",
    "[]",
    "[{}]",
    "{}",
    "null",
    "GA",
    "",
    None,
]
JSON_SHAPES = [
    [{"Code": "1"}],
    {"Code": "2", "Name": "é"},
    ["3"],
    "4",
    5,
    [],
    [{}],
    [None],
    [[1]],
    None,
]
SKILLS = [
    "SQL",
    " sql ",
    "Python",
    " python\n",
    "\xa0Python\N{EM SPACE}",
    "NoSQL",
    "AWS",
    "Machine Learning",
    "Power BI",
    "power  bi",
    "node.js",
    "`shell`",
    "job_skills",
    "Études",
    "\U0001d400",
    "\uff41",
    "",
    " ",
]


def make_edge_case_tables() -> dict[str, list]:
    rng = random.Random(7)
    dates = [
        None,
        *(date(2023, 1, 1) + timedelta(days=47 * step) for step in (0, 1, 2, 8, 9, 13)),
    ]
    dates += [date(2024, 3, 1)] * 2

    def random_descriptor() -> dict | str | None:
        fields = rows.make_descriptor(
            rng.choice(TITLES[1::5]),
            PositionLocationDisplay=rng.choice(LOCATIONS),
            PublicationStartDate=rng.choice(TIMES),
            JobGrade=rng.choice(JSON_SHAPES),
            PositionSchedule=rng.choice(JSON_SHAPES),
            RemoteIndicator=rng.choice([True, False, "TRUE", " true", "yes", 1, None]),
            PositionRemuneration=rng.choice(
                [
                    [],
                    [{}],
                    None,
                    {"MinimumRange": "1"},
                    [{"MinimumRange": 7, "MaximumRange": 7.0}],
                ]
            ),
            UserArea=rng.choice(
                [None, {}, {"Details": []}, {"Details": {"JobSummary": None}}]
                + [{"Details": {"JobSummary": text}} for text in DESCRIPTIONS[:4]]
            ),
        )
        sampled_fields = {
            key: value for key, value in fields.items() if rng.random() < 0.9
        }
        return rng.choice([sampled_fields] * 8 + [None, "text"])

    def random_response() -> tuple[str | None, int | None]:
        valid_body = rows.make_response_body(
            *(random_descriptor() for _ in range(rng.randint(1, 6)))
        )
        bad_bodies = [
            valid_body[:-2],
            valid_body + "}",
            "<html>",
            "{}",
            "null",
            rows.make_response_body(),
            "",
            None,
        ]
        body = valid_body if rng.random() < 0.7 else rng.choice(bad_bodies)
        return body, rng.choice([200] * 8 + [503, None])

    def with_duplicates(records: list) -> list:
        duplicated = records + rng.sample(records, len(records) // 5)
        return rng.sample(duplicated, len(duplicated))

    pages = [
        rows.make_page(run, term, page_number, *random_response())
        for run in (1, 2, 5, 8)
        for term in range(4)
        for page_number in range(1, 5)
        if rng.random() < 0.9
    ]
    staged_postings = [
        rows.staged(
            run,
            term,
            item,
            title=rng.choice(TITLES[1::5]),
            location=rng.choice(LOCATIONS if item % 2 else LOCATIONS[:2]),
            description=rng.choice(DESCRIPTIONS if item % 2 else DESCRIPTIONS[:1]),
            posted_date=rng.choice(TIMES if item % 2 else TIMES[:2]),
            close_date=rng.choice(TIMES if item % 2 else ["2024-03-15", None]),
            salary_min=rng.choice(SALARIES if item % 2 else ["70000"]),
            job_grade=rng.choice(CODES),
            employment_type=rng.choice(CODES),
        )
        for run in (3, 4, 9, 10, 11)
        for term in range(3)
        for item in range(20 if run < 11 else 1)
    ]
    stored_postings = [
        rows.make_stored_posting(
            3 * i,
            role=rng.choice(["data analyst", "Data Analyst", ""]),
            title=rng.choice(TITLES if i % 2 else TITLES[1::10]),
            city=rng.choice(["Austin", "Austin", "", "Various Cities"]),
            state=rng.choice(["Texas", "Texas", "Ohio", "Atlantis"]),
            description=rng.choice(DESCRIPTIONS if i % 2 else DESCRIPTIONS[::10]),
            posted_date=rng.choice(dates),
            close_date=rng.choice(dates),
            salary_min=rng.choice(SALARIES),
            salary_max=rng.choice(SALARIES),
            employment_type=rng.choice(["Full-Time", "full-time", "7", "", None]),
            is_remote=rng.random() < 0.3,
        )
        for i in range(200)
    ]
    listings = [
        rows.make_listing(
            2 * i,
            rng.choice(TITLES),
            company=rng.choice([f"Firm {i % 14}"] * 4 + [" FIRM 1 ", " ", None]),
            region=rng.choice(["Europe", "", None]),
            seniority=rng.choice(["Entry", "Director", None]),
            first_seen=rng.choice(dates),
            last_processed_time=rng.choice(TIMES),
        )
        for i in range(150)
    ]

    def random_skill_list() -> str | None:
        skills = rng.choices(SKILLS, k=rng.randint(0, 7))
        return ",".join(skills) if rng.random() < 0.9 else None

    # Listing 10 is a skewed key: it has more skills rows than are ever collected in a single task.
    skill_posting_ids = [rng.randrange(0, 320, 2) for _ in range(200)] + [10] * 250
    return {
        **rows.SETTINGS,
        "search_pages": with_duplicates(pages),
        "raw_postings": with_duplicates(staged_postings),
        "stored_postings": stored_postings,
        "job_postings": with_duplicates(listings) + listings[5:6] * 40,
        "job_skills": with_duplicates(
            [(posting_id, random_skill_list()) for posting_id in skill_posting_ids]
        ),
        "csv_drops": [
            (
                1,
                "postings",
                '\ufeff Job_Title ,POSTING_ID,x\r\n"a, ""b""\r\nc",7,x\r\n\r\n,8\r\n',
            ),
            (
                2,
                "postings",
                'posting_id,first_seen\n1,2024-02-30\n2,2024-02-29\n3,"NA"\n4,,\n x,',
            ),
            (
                3,
                "postings",
                "\n\nposting_id,job_title,last_processed_time\n5,Data Analyst,soon\n5",
            ),
            (4, "postings", "job_title\nData Analyst\n"),
            (5, "postings", "posting_id\n"),
            (6, "postings", ""),
            (
                -7,
                "skills",
                'job_skills,posting_id\n"SQL, a.b",1\nposting_id,0012\nNaN,3\n',
            ),
            (7, "skills", "job_skills,posting_id\nSQL,1234567890123456789\n"),
            (8, "other", "posting_id\n1\n"),
        ],
    }
