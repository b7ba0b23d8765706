"""Small source tables for tests. All rows are synthetic, and invalid ones are intentional."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from tallyhouse.functions.questions import BOOLEAN, SCALE, TEXT

at = datetime.fromisoformat
SUBMITTED_AT = at("2019-08-20 09:00")

# Small enough to verify by hand. Tenant 2 reuses tenant 1's labels to expose cross-tenant leaks.
WORKED_EXAMPLE = {
    "questions": [
        (1, "How happy are you?", SCALE),
        (2, 'Would you say "yes", again?', BOOLEAN),
        (3, "Ideas for the café?", TEXT),
        (4, "Pick one", "Question::OtherQuestion"),
    ],
    "survey_templates": [(11, 1), (12, 2), (13, 3), (14, 4)],
    "surveys": [
        (101, 1, 11, at("2019-07-02 23:59:59")),
        (102, 1, 11, at("2019-07-09 00:00")),
        (103, 1, 12, at("2019-07-16 12:00")),
        (104, 1, 13, at("2019-07-23 12:00")),
        (105, 1, 14, at("2019-07-30 12:00")),
        (106, 1, None, at("2019-08-06 12:00")),
        (107, 1, 11, at("2019-08-13 12:00")),
        (108, 1, 11, at("2019-07-09 18:00")),
        (201, 2, 11, at("2019-07-02 12:00")),
    ],
    "segments": [(1, 1, "Eng"), (2, 1, "Sales"), (3, 1, "Eng"), (9, 2, "Eng")],
    "filters": [(1, 1, "Remote"), (2, 1, "Manager"), (9, 2, "Remote")],
    "responses": [
        (1, 1, 101, 1, 8, SUBMITTED_AT),
        (2, 1, 101, 1, 6, SUBMITTED_AT),
        (3, 1, 101, 1, None, None),
        (4, 1, 101, 2, None, SUBMITTED_AT),
        (5, 1, 101, None, 10, SUBMITTED_AT),
        (6, 1, 101, 1, 0, SUBMITTED_AT),
        (7, 1, 101, 2, 5, None),
        (8, 1, 101, 1, 9, SUBMITTED_AT),
        (9, 1, 102, 3, 4, SUBMITTED_AT),
        (10, 1, 102, 1, None, None),
        (11, 1, 103, 1, 1, SUBMITTED_AT),
        (12, 1, 103, 1, 0, SUBMITTED_AT),
        (13, 1, 103, 1, None, None),
        (14, 1, 103, 9, 1, SUBMITTED_AT),
        (15, 1, 104, 2, None, SUBMITTED_AT),
        (16, 1, 105, 2, 3, SUBMITTED_AT),
        (17, 1, 106, 1, 7, SUBMITTED_AT),
        (18, 2, 201, 9, 2, SUBMITTED_AT),
        (19, 1, 108, 1, 1, SUBMITTED_AT),
    ],
    "filterships": [
        *[
            (response_id, "Response", 1)
            for response_id in (1, 2, 3, 4, 5, 9, 9, 11, 12, 13, 14, 17)
        ],
        *[(response_id, "Response", 2) for response_id in (1, 7, 10, 15, 16)],
        *[(response_id, "Response", 9) for response_id in (8, 18)],
        (6, "User", 1),
    ],
}

EDGE_CASE_TEXTS = [
    "Ops",
    "Ops",
    " ops\t",
    "OPS",
    "",
    " ",
    "NULL",
    '#1, the "annex"',
    "back\\slash\\",
    "two\r\nlines",
    "two\nlines",
    "two\rlines",
    "İnsan",
    "i̇nsan",
    "ΟΔΟΣ",
    "οδος",
    "Café",
    "Café",
    "物流 🌱",
    None,
]

HUGE_ID = 2**62 + 1


def generate_dirty_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate a few thousand rows covering every data quality issue the schemas allow.

    Includes nulls, duplicates, dangling foreign keys, negative and huge IDs, outlier answers, and
    timestamps before 1970, inside a daylight-saving gap, and on every boundary the queries use.
    """
    rng = random.Random(seed)

    def maybe_corrupt(value, *bad_values):
        return rng.choice([None, *bad_values]) if rng.random() < 0.04 else value

    surveys_per_tenant = {5: 30, -3: 9, 0: 7, HUGE_ID: 6, 8: 3}
    question_types = (
        [SCALE] * 4 + [BOOLEAN] * 2 + [TEXT, SCALE.lower(), BOOLEAN + " ", None, SCALE]
    )
    prompts = (
        ['How is it, "really"?', "", " padded\r\n", "long " * 600]
        + ["Why?"] * 6
        + [None]
    )
    start_times = [
        "2024-01-02 17:00",
        "1969-11-04 17:00",
        "2024-03-10 02:30",
        "2024-02-06 01:45",
    ]
    delays = [
        timedelta(minutes=minutes)
        for minutes in (0, 15, 30, 60, 91, 1440, 2880, 10080, 20160)
    ]
    jitters = [
        timedelta(microseconds=micros)
        for micros in (0, 0, 0, 1, -1, 999_999, 1_000_000)
    ]
    tables = {
        "questions": [
            (i - 2, prompt, question_type)
            for i, (prompt, question_type) in enumerate(zip(prompts, question_types))
        ],
        "survey_templates": [(i, i - 2) for i in range(len(question_types) + 1)]
        + [(20, None)],
        **{
            name: []
            for name in ("surveys", "segments", "filters", "responses", "filterships")
        },
    }

    def add_labels(table: str, tenant_id: int, count: int) -> list[int]:
        ids = [len(tables[table]) - 4 + i for i in range(count)]
        tables[table] += [
            (i, maybe_corrupt(tenant_id), rng.choice(EDGE_CASE_TEXTS)) for i in ids
        ]
        return ids

    for index, (tenant_id, n_surveys) in enumerate(surveys_per_tenant.items()):
        segment_ids = add_labels("segments", tenant_id, 7 if tenant_id == 5 else 3)
        filter_ids = add_labels("filters", tenant_id, 0 if tenant_id == 8 else 7)
        respondents = [
            (
                rng.choice(segment_ids),
                [
                    tag_id
                    for i, tag_id in enumerate(filter_ids)
                    if rng.random() < 0.9 - i / 8
                ],
            )
            for _ in range(60 if tenant_id == 5 else 16)
        ]
        for week in range(n_surveys):
            survey_id = len(tables["surveys"]) - 10
            template_id = rng.choice([0, 0, 0, 1, 1, 2, 4, rng.randrange(22)])
            sent_at = at(start_times[index % 4]) + timedelta(
                weeks=week // 2 * rng.choice([3, 3, 5])
            )
            tables["surveys"].append(
                (
                    survey_id,
                    maybe_corrupt(tenant_id),
                    maybe_corrupt(template_id),
                    maybe_corrupt(sent_at),
                )
            )
            for segment_id, tag_ids in respondents:
                response_id = len(tables["responses"]) * 2**33 - 2**40
                is_submitted = rng.random() < 0.95 - 0.17 * (week % 6)
                answer = (
                    rng.randint(0, 1) if template_id in (4, 5) else rng.randint(1, 10)
                )
                tables["responses"].append(
                    (
                        response_id,
                        maybe_corrupt(tenant_id, 5, 77),
                        maybe_corrupt(survey_id, 999, -10),
                        maybe_corrupt(segment_id, 999, 0),
                        (
                            maybe_corrupt(answer, 0, 11, -1, -2, 99)
                            if is_submitted or rng.random() < 0.05
                            else None
                        ),
                        (
                            sent_at + rng.choice(delays) + rng.choice(jitters)
                            if is_submitted
                            else None
                        ),
                    )
                )
                for tag_id in tag_ids:
                    link = (
                        maybe_corrupt(response_id, 1),
                        maybe_corrupt("Response", "User", "response"),
                        maybe_corrupt(tag_id, 999, 0),
                    )
                    tables["filterships"] += [link] * rng.choice([1] * 12 + [2, 4])

    tables["segments"] += [(100 + i, 9, text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    _add_extreme_tenant(tables, 6)
    tables["response_changes"] = _generate_response_changes(rng, tables)
    for rows in tables.values():
        rng.shuffle(rows)
    return tables | {
        "segment_changes": _generate_label_changes(rng, tables["segments"]),
        "filter_changes": _generate_label_changes(rng, tables["filters"]),
        "filtership_changes": _generate_filtership_changes(rng, tables),
        "response_reloads": _generate_reloaded_responses(rng, tables["responses"]),
    }


def _add_extreme_tenant(tables: dict[str, list[tuple]], tenant_id: int) -> None:
    """Add a tenant with sums that overflow 32 bits and label pairs scoring +inf, -inf and both."""
    tables["surveys"] += [
        (500, tenant_id, 0, SUBMITTED_AT),
        (501, tenant_id, 0, SUBMITTED_AT),
        (502, 10, 0, SUBMITTED_AT),
    ]
    tables["segments"].append((500, tenant_id, "Unit"))
    tables["filters"] += [(500 + i, tenant_id, f"Tag {i}") for i in range(4)]
    cases = [
        (500, 2**31 - 1, SUBMITTED_AT, [500, 500, 500]),
        (501, -(2**31), SUBMITTED_AT, [500]),
        (500, 3, None, [501, 502]),
        (501, -3, None, [502, 503]),
    ]
    for i, (survey_id, answer, submitted_at, tag_ids) in enumerate(cases):
        tables["responses"].append(
            (HUGE_ID + i, tenant_id, survey_id, 500, answer, submitted_at)
        )
        tables["filterships"] += [
            (HUGE_ID + i, "Response", tag_id) for tag_id in tag_ids
        ]


def _generate_response_changes(
    rng: random.Random, tables: dict[str, list[tuple]]
) -> list[tuple]:
    """Generate a response change log in which one hot key receives a third of the changes.

    The log also deletes all of tenant 77's responses and inserts the first one for tenant 88.
    """
    responses = tables["responses"]
    new_ids = list(range(1, 60))
    target_ids = [row[0] for row in rng.sample(responses, 60)] + new_ids
    tables["filterships"] += [
        (response_id, "Response", rng.randint(-4, 2)) for response_id in new_ids * 2
    ]
    log = []
    for change_id in range(-50, 400):
        response_id = 1 if change_id % 3 == 0 else rng.choice(target_ids)
        changed_at = at("2024-03-05 02:30") + timedelta(
            hours=12 * (change_id // 15 - rng.randint(0, 1))
        )
        op = rng.choice(["insert", "insert", "update", "update", "delete", "DELETE"])
        tenant_id, *rest = rng.choice(responses)[1:]
        fields = (
            [None] * 5
            if op == "delete"
            else [5 if tenant_id in (77, 6) else tenant_id, *rest]
        )
        log += [(change_id, op, changed_at, response_id, *fields)] * rng.choice(
            [1] * 9 + [2]
        )
    final_changes = [
        (row[0], "delete", [None] * 5) for row in responses if row[1] == 77
    ]
    final_changes.append((70, "insert", [88, 1, 1, 4, SUBMITTED_AT]))
    return log + [
        (1000 + i, op, SUBMITTED_AT, response_id, *row)
        for i, (response_id, op, row) in enumerate(final_changes)
    ]


def _simulate_log_delivery(rng: random.Random, changes: list[tuple]) -> list[tuple]:
    """Build a change log from (op, row) pairs: assign IDs, duplicate every tenth, and shuffle."""
    log = [(i - 20, op, SUBMITTED_AT, *row) for i, (op, row) in enumerate(changes)]
    return rng.sample(log + log[::10], len(log + log[::10]))


def _generate_label_changes(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    """Generate renames, tenant moves and deletes, and insert ID 999 to resolve dangling keys."""
    changes = [("insert", (999, 5, "Ops"))]
    for row_id, tenant_id, label in rng.choices(
        rng.sample(rows, len(rows) // 2), k=len(rows)
    ):
        op = rng.choice(["update"] * 4 + ["insert", "delete", "DELETE"])
        fields = rng.choice([tenant_id] * 6 + [5, None]), rng.choice(
            [label] * 4 + EDGE_CASE_TEXTS
        )
        changes.append(
            (op, (row_id, None, None) if op == "delete" else (row_id, *fields))
        )
    return _simulate_log_delivery(rng, changes)


def _generate_filtership_changes(
    rng: random.Random, tables: dict[str, list[tuple]]
) -> list[tuple]:
    """Generate link changes: a third for one hot key, and many for responses that also change."""
    changed_response_links = [
        (row[3], "Response", rng.randint(-4, 2))
        for row in tables["response_changes"][:80]
    ]
    links = rng.sample(tables["filterships"], 120) + changed_response_links
    links += links[:1] * 100
    ops = ["insert", "insert", "delete", "delete", "DELETE"]
    return _simulate_log_delivery(
        rng, [(rng.choice(ops), link) for link in rng.choices(links, k=700)]
    )


def _generate_reloaded_responses(
    rng: random.Random, responses: list[tuple]
) -> list[tuple]:
    """Generate rows with random fields nulled or copied from another row, plus two new IDs."""
    return [(1, 5, -10, 0, 3, SUBMITTED_AT), (2, None, None, None, None, None)] + [
        (
            row[0],
            *(
                rng.choice([old] * 9 + [new, None])
                for old, new in zip(row[1:], other[1:])
            ),
        )
        for row, other in zip(responses[:500], responses[500:])
    ]
