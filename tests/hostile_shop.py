"""A small shop dataset with ties, duplicates, hot keys and boundary values.

All data is synthetic, and the malformed values are intentional.
"""

import random
from datetime import UTC, datetime, timedelta

from tests.support import write_shop

MAX_LONG = 2**63 - 1
FIRST_DAY = datetime(2019, 7, 8, tzinfo=UTC)

# Seconds after midnight that fall on, just before and just after the jobs' time boundaries.
SECOND_OFFSETS = [
    0,
    1,
    59,
    60,
    61,
    1_799,
    1_800,
    1_801,
    3_599,
    3_600,
    3_601,
    5_401,
    7_200,
    86_399,
]
DAY_OFFSETS = [0, 3, 7, 8, 9, 10, 13, 14, 15, 17, 18, 20]

BAD_USERS = [
    None,
    "",
    " 7",
    "007",
    "+7 ",
    "-3",
    "7.0",
    "7\n",
    "\t7",
    "٧",
    "u7",
    str(MAX_LONG),
    "9" * 20,
]
BAD_DATES = [
    None,
    "",
    "2019/07/20",
    "2019-7-20",
    "2019-07-20 ",
    "2019-02-29",
    "2019-07-2x",
    "0000-01-01",
]
BAD_TIMES = [
    None,
    "",
    "2019-07-20",
    "2019-07-20T10:00:00",
    "2019-07-20 24:00:00",
    "2019-07-20 10:00:60",
    "2019-07-20 10:00:00.5",
    "2019-07-20 10:00:00\n",
]
# In the test time zone, daylight saving time skips an hour in March and repeats one in November.
DST_TRANSITION_TIMES = [
    "2019-03-10 02:30:00",
    "2019-03-10 03:00:00",
    "2019-11-03 01:30:00",
]
EDGE_CASE_ID_LISTS = [
    "",
    ",",
    ",,",
    ",1",
    "1,,2,",
    "2,2,2",
    "01, 1,1 ",
    "gift,3",
    "-1,+2",
    f"{MAX_LONG},{MAX_LONG}0",
]
KEYWORDS = [
    "tea",
    " TEA ",
    "Tea\n",
    "",
    "   ",
    "CAFÉ",
    "café",
    "茶",
    "🍵",
    "￮",
    "a  b",
]
BAD_LINES = [
    None,
    "",
    ",,,,",
    "ts,area,city,user,ad",
    "1563580800000,north,port,5,",
    "1563580800000,north,port,5,,,",
    "1563580800000;north;port;5;1",
    " 1563580800000,north,port,5,1",
    "-5,north,port,5,1",
    "15635808000000,north,port,5,1",
]
EDGE_CASE_LINES = [
    "0,north,port,5,1",
    "0001563580800,north,port,5,1",
    "9999999999999,north,port,5,1",
    "1563580800000,,,,1",
    "1563580800000,north,port,5,,extra",
    "1563580800000,north,port,5,1,extra,fields,",
    "1563580800000,north,po\nrt,5,1",
    "1563580800000,north,port,5,1\r",
    "1563580800000,a:b,c,5,1",
    "1563580800000,a,b:c,5,1",
    "1563580800000,华北,北京, 5,01",
]


def write_edge_case_shop(data_dir, seed=0):
    """Write the edge-case tables to `data_dir`."""
    rng = random.Random(seed)
    return write_shop(
        data_dir,
        user_visit_action=_generate_actions(rng),
        ads_log=_generate_ad_messages(rng),
        user_info=[
            (
                user_id,
                None,
                None,
                age,
                rng.choice(["cook", "Cook", None]),
                rng.choice("fm"),
            )
            for user_id in [*range(1, 13), 7, 7, 3, MAX_LONG, -3]
            for age in [rng.choice([None, -1, 0, 19, 20, 20, 35, 35, 50, 50, 51, 999])]
        ]
        + [(7, None, None, 30, None, None)] * 2,
        product_info=[
            (
                product_id,
                rng.choice(["pen", "PEN", "墨", 'a,"b":', None, f"item {product_id}"]),
                seller,
            )
            for product_id in [*range(12), 2, 2, 5, -1, 77, MAX_LONG]
            for seller in [rng.choice(["own", "Own", "", None])]
        ],
        city_info=[
            (1, "port", "north"),
            (2, "port", "north"),
            (3, "hill", "north"),
            (4, "dale", "north"),
            (5, None, "north"),
            (6, None, "void"),
            (7, "port", None),
            (8, "北京", "华北"),
        ],
        manual_bans=[
            ("2", None),
            (" 4", None),
            ("nobody", FIRST_DAY),
            ("5", FIRST_DAY + timedelta(days=9, seconds=60)),
            ("6", FIRST_DAY + timedelta(days=14, seconds=1_800, microseconds=1)),
            ("9", FIRST_DAY + timedelta(days=17)),
        ],
        ad_counter_store=[
            ("1:2019-07-08:1", 99),
            ("3:2019-07-17:2", 97),
            ("10:2019-07-01:1", 500),
            ("2:2019-07-08:1", 100),
            ("not a key", 0),
        ],
        report_conditions=[
            {"condition_id": condition_id, "target_page_flow": flow, **bounds}
            for condition_id, (flow, bounds) in enumerate(_CONDITIONS)
        ],
    )


_CONDITIONS = [
    ("1,2,3,4", {}),
    ("1,1,2", {"start_date": "", "end_date": "soon", "start_age": 0, "end_age": 0}),
    ("1,2,1,2", {"start_date": "2019-07-17", "start_age": 20}),
    (" 2,03,x,4,5,", {"end_date": "2019-07-18", "end_age": 35}),
    ("1,2", {"start_date": "2019-07-25", "end_date": "2019-07-17"}),
    ("2,1", {"start_date": "1899-12-31", "end_date": "2150-01-01", "start_age": -1}),
    ("3", {"start_age": 50, "end_age": 20}),
    (None, {"start_date": "2019-07-17", "end_date": "2019-07-17"}),
    (",,", {"start_date": "2300-01-01", "end_date": "1800-01-01"}),
]


def _maybe_edge_case(rng, edge_cases, default, probability=0.06):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _generate_id_list(rng, upper_bound):
    ids = rng.choices(range(upper_bound), k=rng.randint(1, 5))
    return _maybe_edge_case(rng, EDGE_CASE_ID_LISTS, ",".join(map(str, ids)), 0.25)


def _generate_actions(rng):
    rows = []
    for visit_index in range(160):
        is_hot_key = visit_index % 3 == 0
        user_id = "7" if is_hot_key else str(rng.randint(1, 30))
        session_id = (
            "endless"
            if is_hot_key
            else _maybe_edge_case(rng, [None, ""], f"s{visit_index}", 0.1)
        )
        day = FIRST_DAY + timedelta(days=rng.choice(DAY_OFFSETS))
        offsets = sorted(rng.choices(SECOND_OFFSETS, k=rng.randint(1, 14)))
        for step, offset in enumerate(offsets):
            page_id = _maybe_edge_case(rng, [1, 2, 3, 9, 2**40], step % 7 + 1, 0.3)
            row = _generate_action(
                rng, user_id, session_id, page_id, day + timedelta(seconds=offset)
            )
            rows += [row] * _maybe_edge_case(rng, [2, 3, 9], 1, 0.1)
    rng.shuffle(rows)
    return rows


def _generate_action(rng, user_id, session_id, page_id, event_time):
    log_date = event_time + timedelta(days=_maybe_edge_case(rng, [1, 3], 0))
    default_type = rng.choice(["click", "click", "order", "pay", ""])
    action_types = _maybe_edge_case(rng, ["click order", "order pay"], default_type)
    row = {
        "date": _maybe_edge_case(rng, BAD_DATES, f"{log_date:%Y-%m-%d}"),
        "user_id": _maybe_edge_case(rng, BAD_USERS, user_id, 0.03),
        "session_id": session_id,
        "page_id": page_id,
        "action_time": _maybe_edge_case(
            rng, BAD_TIMES + DST_TRANSITION_TIMES, f"{event_time:%Y-%m-%d %H:%M:%S}"
        ),
        "search_keyword": _maybe_edge_case(rng, KEYWORDS, None, 0.3),
        "click_category_id": _maybe_edge_case(rng, [None, -2], -1),
        "click_product_id": _maybe_edge_case(rng, [None, -2, 3], -1),
        "city_id": _maybe_edge_case(rng, [None, 99], rng.randint(1, 8)),
    }
    if "click" in action_types:
        row["click_category_id"] = _maybe_edge_case(
            rng, [-1, MAX_LONG, -MAX_LONG - 1], rng.randrange(13)
        )
        row["click_product_id"] = _maybe_edge_case(
            rng, [-1, MAX_LONG], rng.randrange(14)
        )
    for action_type in ("order", "pay"):
        if action_type in action_types:
            row[f"{action_type}_category_ids"] = _generate_id_list(rng, 13)
            row[f"{action_type}_product_ids"] = _maybe_edge_case(
                rng, [None], _generate_id_list(rng, 14)
            )
    return row


def _generate_ad_messages(rng):
    messages = []

    def add_click(event_time, user_id, ad_id, city):
        delay_seconds = _maybe_edge_case(rng, [-5, 1, 3_600, 90_000, 259_200], 0, 0.15)
        area = rng.choice(["north", "north", "North", "void"])
        value = (
            f"{round(event_time.timestamp() * 1_000)},{area},{city},{user_id},{ad_id}"
        )
        messages.append((event_time + timedelta(seconds=delay_seconds), value))
        if rng.random() < 0.05:
            messages.append((event_time + timedelta(days=rng.choice([0, 9])), value))

    for _ in range(700):
        event_time = FIRST_DAY + timedelta(
            days=rng.choice(DAY_OFFSETS),
            seconds=rng.choice(SECOND_OFFSETS),
            milliseconds=rng.choice([-1, 0, 0, 1]),
        )
        user_id = _maybe_edge_case(
            rng, ["007", " 7", "", "x", " 4"], str(rng.randint(1, 12)), 0.15
        )
        add_click(
            event_time,
            user_id,
            rng.choice("123"),
            rng.choice(["port", "hill", "moon", ""]),
        )

    # Click bursts that start shortly before midnight.
    for user_id, day_offset, num_clicks, gaps_ms in [
        ("13", 8, 400, [0, 100, 700]),
        ("13", 17, 60, [0, 60_000]),
        ("14", 8, 130, [9_000]),
        ("15", 17, 45, [59_999, 60_000]),
        ("16", 3, 150, [10] * 30 + [60_001]),
        ("2", 3, 110, [5]),
        ("7", 13, 120, [1_000]),
    ]:
        event_time = FIRST_DAY + timedelta(days=day_offset, minutes=-10)
        for _ in range(num_clicks):
            event_time += timedelta(milliseconds=rng.choice(gaps_ms))
            add_click(event_time, user_id, "1", "port")

    messages += [
        (FIRST_DAY + timedelta(days=12), value)
        for value in (BAD_LINES + EDGE_CASE_LINES) * 2
    ]
    rng.shuffle(messages)
    return [
        (i * 2**33 - 5, received_at, value)
        for i, (received_at, value) in enumerate(messages)
    ]
