"""Small input tables of edge-case rows. All text, markup and data corruption in them is synthetic."""

import json
import random
from datetime import datetime, timedelta
from math import inf, nan

import numpy as np

from pentaframe.functions.listing_fields import CARD_CLASS, SEARCH_BASE

START_TIME = datetime(2024, 1, 1)
INT_MAX = 2**31 - 1

EDGE_CASE_NAMES = [
    None,
    "",
    " ",
    "Elm",
    "elm",
    "Elm ",
    'The "Elms", Upper',
    "Élm",
    "a\\",
    "two\nlines",
    "😀",
    "ﬁn",
]


def income_areas() -> list:
    rng = random.Random(1)
    incomes = [None, 0, 1, -7, 300_000, INT_MAX]
    rows = [
        (
            area,
            rng.choice(EDGE_CASE_NAMES[:5]),
            rng.choice(EDGE_CASE_NAMES),
            rng.choice([None, 1]),
            rng.choice(incomes),
        )
        for area in range(150)
    ]
    return rows + rows[:20]


def businesses() -> list:
    rng = random.Random(2)
    rows = [
        {
            "business_id": rng.choice(
                [None, "", "hot", "HOT", f"b{i % 40}", f"b{i % 40}"]
            ),
            "business_name": rng.choice(EDGE_CASE_NAMES),
            "address": rng.choice([None, "", "1 Elm St"]),
            "city": rng.choice(EDGE_CASE_NAMES),
            "state": rng.choice([None, "NV", "nv", f"S{i}"]),
            "latitude": rng.choice(
                [None, nan, 36.0, 36.1, 35.80743, -90.0, 90.5, -0.001]
            ),
            "longitude": rng.choice(
                [None, nan, -115.0, -115.0, -114.76846, 180.0, inf]
            ),
            "stars": rng.choice([None, nan, 1.0, 4.5, 5.0]),
            "categories": rng.choice(
                [None, "Fast Food", "Bars, Restaurants", "Seafood", "restaurants"]
            ),
        }
        for i in range(260)
    ]
    missing_id_row = {"latitude": nan, "stars": 2.5, "categories": "Food"}
    distant_row = {
        "business_id": "far",
        "latitude": 0.0,
        "longitude": 0.0,
        "stars": 3.0,
        "categories": "Food",
    }
    return [*rows, *rows[:10], missing_id_row, distant_row, {}]


def reviews() -> list:
    rng = random.Random(3)
    tokens = [
        "The",
        "good",
        "GOOD.",
        "bad",
        "don't",
        "café",
        "a\xa0b",
        '"',
        "",
        "\t",
        "\r\n",
        "\x0b",
        "\x0c",
    ]
    texts = [None, "", " \n ", " the"] + [
        " ".join(rng.choices(tokens, k=rng.randrange(12))) for _ in range(150)
    ]
    rows = [
        (
            review_id,
            rng.choice(
                [None, "", "hot", "hot", "hot", "unknown", f"b{review_id % 40}"]
            ),
            rng.choice([None, "2024-01-01"]),
            rng.choice([None, nan, 0.0, 3.5, 1.0, 2.0, 4.0, 5.0, 5.0]),
            text,
        )
        for review_id, text in enumerate(texts, -3)
    ]
    return rows + rows[::3]


def questions() -> list:
    rng = random.Random(4)
    tokens = [
        "Why",
        "why?",
        "good",
        "isn't",
        "c++",
        "a_b",
        "x\ry",
        "\r\n",
        '"so"',
        "a\xa0b",
        "“é”",
        "\\",
        "w7",
    ]
    texts = [None, "", "?!", " ".join(f"w{i % 130}" for i in range(400))]
    texts += [
        " ".join(rng.choices(tokens, k=rng.randrange(1, 9))) + f" once{i}"
        for i in range(60)
    ]
    qids = [2**63 - 1, -(2**63), *rng.sample(range(-99, 99), len(texts) - 2)]
    return [
        (qid, text, (1, 0, 0, 0, None, 2)[i % 6])
        for i, (qid, text) in enumerate(zip(qids, texts))
    ]


def make_vector_line(word: str, first_value: str = "0.5", dims: int = 300) -> str:
    return " ".join(
        [
            word,
            first_value,
            *(f"{(len(word) + dim) % 7 - 3}e-1" for dim in range(dims - 1)),
        ]
    )


def word_vector_lines() -> list:
    lines = [
        make_vector_line(word)
        for word in (
            "good",
            "Good",
            '"',
            ",",
            "\\",
            "café",
            "why",
            "a\tb",
            "",
            "two words",
        )
    ]
    lines += [
        make_vector_line("good", value)
        for value in ("-.25", "nan", "n/a", "1e39", "1d", "0x1p3", "Infinity")
    ]
    lines += [
        make_vector_line("bad", "+2."),
        make_vector_line("bad") + " ",
        make_vector_line("bad") + "\r",
        None,
        "",
    ]
    lines += [make_vector_line("short", dims=299), make_vector_line("long", dims=301)]
    return list(enumerate(lines))


def card(
    price: str | None = "$250,000",
    status: str = "House for sale",
    info: str | None = "3 bds 2.5 ba 1,200 sqft",
    address: str | None = "1 Elm St, Chicago, IL",
    home: int | None = 1,
) -> str:
    """Build the HTML for a listing card, omitting fields set to None."""
    fields = {"price": price, "info": info, "address": address}
    fields = {name: text for name, text in fields.items() if text is not None}
    spans = [
        f'<span class="zsg-photo-card-{name}">{text}</span>\n'
        for name, text in fields.items()
    ]
    link = (
        ""
        if home is None
        else f'<a href="/agents/">Agent</a><a href="/homedetails/{home}/">View</a>'
    )
    heading = f'<div class="caption"><span><span class="zsg-icon-for-sale"></span>{status}</span></div>\n'
    return f'<div class="{CARD_CLASS}">{heading}{"".join(spans)}{link}</div>'


def make_search_page_row(
    page_id: int, html: str | None, area: str | None = "Elm Park", hour: int = 0
) -> tuple:
    url = f"{SEARCH_BASE}Elm-Park-Chicago-IL/{8 + page_id % 2}_p/"
    return (
        page_id,
        url,
        "search",
        area,
        START_TIME + timedelta(hours=hour),
        (200, None)[page_id % 2],
        html,
    )


def make_detail_page_row(
    page_id: int, home: int, *facts: str, hour: int = 0, status: int = 200
) -> tuple:
    spans = "".join(
        f'<span class="ds-body ds-home-fact-value">{fact}</span>' for fact in facts
    )
    html = f'<span class="ds-body">$9,999/month</span>{spans}' if facts else None
    url = f"{('http', 'https')[page_id % 2]}://www.homes.example/homedetails/{home}/"
    return (
        page_id,
        url,
        "detail",
        None,
        START_TIME + timedelta(hours=hour),
        status,
        html,
    )


def listing_pages() -> list:
    prices = [
        "$1.15M",
        "$899K",
        "From $310,000",
        "$--",
        "$2.5",
        "$0.0005K",
        "$" + "9" * 19,
        "",
        None,
    ]
    statuses = [
        "Condo for sale",
        "Townhouse for sale",
        " New nice big House",
        "Auction",
        "Pre-foreclosure",
    ]
    infos = [
        "Studio -- sqft",
        "2 bds\n900 sqft",
        "1 bd " + "9" * 20 + " sqft",
        "." * 192 + "1,200 sqft",
        None,
    ]
    addresses = [
        "1 Elm # 3 APT 2",
        "2 CAPTAIN St",
        "3 Elm UNIT 4",
        "(undisclosed Address), Chicago, IL",
        "",
        None,
    ]
    footer = '<div class="footer">See foreclosure deals <a href="/homedetails/9/">here</a></div>'
    bodies = [
        "".join(card(price=price) for price in prices) + footer,
        "".join(card(status=status, home=2) for status in statuses),
        "".join(card(info=info, home=3) for info in infos),
        "".join(
            card(address=address, home=home) for home, address in enumerate(addresses)
        ),
        "</div></div>" + card(home=None) * 3 + footer,
        "<div>"
        + card(home=None).removesuffix("</div>")
        + card(home=7)
        + "</div>"
        + footer,
        card().replace("<div class", '<div id="x" class', 1)
        + card().split(", Chicago")[0],
        card().replace(CARD_CLASS, CARD_CLASS + " advert")
        + card().replace(" class", " data-class", 1),
        "",
        None,
    ]
    areas = ["Elm Park", "Elm-Park", None]
    search_rows = [
        make_search_page_row(i, html, areas[i % 3], hour=-(i // 2))
        for i, html in enumerate(bodies + bodies[:4])
    ]
    return search_rows + [
        make_search_page_row(50, "no cards", " O’Oak "),
        make_detail_page_row(
            100, 1, "$5", "ask/month", "$1,200/month", "$7/month", hour=2
        ),
        make_detail_page_row(101, 1, "$1/month", hour=1),
        make_detail_page_row(102, 1, "$2/month", hour=3, status=404),
        make_detail_page_row(103, 2, "$3/month"),
        make_detail_page_row(104, 2, "$--/month or $4/month"),
        make_detail_page_row(105, 3),
        make_detail_page_row(106, 4, "$" + "9" * 20 + "/month"),
    ]


def geocodes() -> list:
    lookups = [
        ("1 Elm St, Chicago, IL", 41.0, -87.0),
        ("1 Elm St, Chicago, IL", 42.0, -87.5),
    ]
    lookups += [
        ("1 Elm St, Chicago, IL", None, -88.0),
        ("2 CChicago IL", nan, 1.0),
        ("3 ELM CHICAGO IL", 1.0, 1.0),
    ]
    latitudes = [-80.5, -80.0, -0.001, 0.0, 56.0, 64.0, 72.0, 84.0, 84.1, None, inf]
    longitudes = [-180.0, 0.0, 3.0, 9.0, 12.0, 21.0, 33.0, 42.0, 180.0, 272.3, nan]
    lookups += [
        ("", latitude, longitude) for latitude in latitudes for longitude in longitudes
    ]
    return [(lookup_id, *lookup) for lookup_id, lookup in enumerate(lookups)]


def scan_labels() -> list:
    labels = [
        "1",
        "0",
        "0",
        "1",
        "0",
        None,
        "",
        " 1",
        "0",
        "1",
        "0",
        "1",
        "0",
        "0",
        "0",
        "0",
    ]
    return [(f"{i:03}", label) for i, label in enumerate(labels)]


def scan_files() -> list:
    rng = np.random.default_rng(5)
    shapes = [
        (96, 96, 3),
        (96, 96, 1),
        (1, 1, 1),
        (50, 111, 3),
        (200, 7, 3),
        (2, 2, 3),
        (2, 2, 3),
        (2, 2, 3),
    ]
    images = [(*shape, rng.bytes(int(np.prod(shape)))) for shape in shapes]
    images += [
        (2, 2, 3, b"cut"),
        (1, 1, 2, b"ab"),
        (-1, -1, 1, b"a"),
        (0, 5, 3, b""),
        (INT_MAX, INT_MAX, 3, b"a"),
    ]
    images += [(None, None, None, None)]
    rows = [(f"{i:03}.tif", *image) for i, image in enumerate(images)]
    return [*rows, ("014.TIF", *images[0]), ("stray.tif", *images[8])]


def step(
    episode_id: int,
    step_number: int,
    reward: int = 1,
    end_game: bool = False,
    **overrides,
) -> dict:
    """Build a complete game step record with optional field overrides."""
    return {
        "episode_id": episode_id,
        "step": step_number,
        "setup_id": 1,
        "logged_at": START_TIME + timedelta(seconds=step_number % 1000),
        "player": [step_number % 3, 0],
        "monsters": [[10, 4], [3, step_number % 2]],
        "diamonds": [[1, 1], [2, 2], [0, 5]],
        "walls": [[7, i] for i in range(10)],
        "possible_actions": [2, 5, 9],
        "reward": reward,
        "end_game": end_game,
        "action_taken": None if end_game else 1 + step_number % 9,
        "q_online": [9.0, 1.0, 0.0, 9.0, 3.0, 0.0, 0.0, 0.0, 3.0],
        "q_target": [0.1 * action_index + step_number % 5 for action_index in range(9)],
        **overrides,
    }


def game_steps() -> list:
    edge_cases = {
        "player": [None, [], [1], [1, None], [1, 2, 3], [INT_MAX, -INT_MAX]],
        "monsters": [
            None,
            [],
            [[3, 0], [10, 4]],
            [[1, 1], None],
            [[1], [2, 3, 4]],
            [[-1, 1]] * 3,
        ],
        "diamonds": [None, [], [[0, 5], [2, 2], [1, 1]]],
        "walls": [None, [[1, None]] * 10],
        "possible_actions": [None, [], [0, 10, None], [9, None, 5, 5, -1]],
        "action_taken": [None, 0, 10],
        "q_online": [
            None,
            [],
            [1.0] * 8,
            [nan] + [1.0] * 8,
            [None] + [1.0] * 8,
            [-0.0] * 4 + [0.0] * 5,
        ],
        "q_target": [None, [1.0] * 10, [1.0] * 8 + [-inf]],
    }
    overrides = [
        {name: value} for name, values in edge_cases.items() for value in values
    ]
    rows = [step(0, i, reward=i % 4, end_game=i == 59) for i in range(60)]
    for episode, override in enumerate(overrides, 1):
        setup = {"setup_id": 1 + episode % 8}
        rows += [
            step(episode, 0, 0, **setup),
            step(episode, 1, episode, **setup, **override),
            step(episode, 2, **setup),
        ]
        rows += [step(episode, 3, -2, True, **setup, **override)][: episode % 3]
    rows += [step(100, i, end_game=i in (-2, 2, 4)) for i in range(-3, 7)]
    rows += [
        step(101, i, INT_MAX, i > 9000)
        for i in (0, 1, 4095, 4096, INT_MAX - 1, INT_MAX)
    ]
    rows += [
        step(102, -INT_MAX - 1),
        step(102, -INT_MAX),
        step(103, 0, 5, True),
        step(104, 1, 5, True),
    ]
    rows += [step(105, 0), step(105, 1, end_game=True, setup_id=2)]
    rows += rows[::4]
    random.Random(6).shuffle(rows)
    return rows


def model_outputs() -> list:
    rng = random.Random(7)
    scores = [None, nan, -0.1, 1.5, 0.0, 1.0, 0.3, 0.5]
    outputs = [
        (0, rng.choice([0, 0, 1]), round(rng.random(), 2), None) for _ in range(300)
    ]
    outputs += [
        (
            rng.randrange(1, 9),
            rng.choice([None, -1, 0, 0, 1, 1, 4]),
            rng.choice(scores),
            predicted,
        )
        for predicted in [None, None, 0, 1, 8, -1] * 50
    ]
    outputs += [
        (10, 1, 0.9, None),
        (11, 0, 0.1, None),
        (12, 0, 0.4, None),
        (12, 1, 0.4, None),
        (13, None, 0.4, 1),
    ]
    rows = [
        (
            run_id,
            example_id,
            label,
            score,
            predicted,
            START_TIME + timedelta(hours=example_id % 49),
        )
        for example_id, (run_id, label, score, predicted) in enumerate(outputs)
    ]
    return rows + rows[::5]


def _build_feed_payloads() -> list:
    lines = [
        '{"business_id": "b1", "user_id": "u"}',
        '{"user_id": ""}',
        '{"business_id": null}',
        "{}",
        " ",
        "\r",
    ]
    lines += [
        '{"business_id": 7, "review_count": "many", "more": [{}]}\r',
        '{"business_id": "cut',
        "junk",
        "null",
    ]
    lines += [
        '[{"business_id": "b1"}]',
        '{"business_id": "b1"} junk',
        "{}{}",
        "{},{}",
        "{'business_id': 'b1'}",
    ]
    return [
        (folder, body)
        for folder in ("checkin", "tip", "user")
        for body in ("\n".join(lines), "{}\n", "", None)
    ]


def _build_game_setup_payloads() -> list:
    entity_counts = {"nmonsters": 2, "ndiamonds": 3, "nwalls": 10}
    state = {
        name: step(0, 0)[name] for name in ("player", "monsters", "diamonds", "walls")
    }
    states = [
        state,
        state,
        {**state, "walls": []},
        {"player": [4], "monsters": None},
        {},
        None,
    ]
    complete_json = json.dumps(
        {
            "params": {**entity_counts, "max_moves": 7, "diamond_reward": None},
            "states": states,
        },
        indent=1,
    )
    partial_setups = [
        {"params": {"nmonsters": 2, "ndiamonds": 3}, "states": [state]},
        {"states": [state]},
        {"params": entity_counts},
    ]
    return [
        ("game_setup", body)
        for body in (
            complete_json,
            *map(json.dumps, partial_setups),
            complete_json[:-5],
            f"[{complete_json}]",
            None,
        )
    ]


def _build_history_payloads() -> list:
    header = "epoch;acc;loss;val_acc;val_loss"
    malformed_lines = [
        "1;.5;5e-1;;nan",
        "2;1;1;1",
        "x;1;1;1;1",
        "-3;1;1;1;1",
        "1234567890;1;1;1;1",
        "",
        "04; 1;1d;inf;1e999",
    ]
    loss_curves = [
        [5, 4] + [4] * 10 + [1],
        [5] + [6] * 9 + [4, "nan"],
        ["nan"] * 12,
        [3, 2, 1],
    ]
    logs = [
        [f"{2 * epoch};0.5;1;0.5;{loss}" for epoch, loss in enumerate(curve)]
        for curve in loss_curves
    ]
    bodies = ["\n".join([header, *log]) for log in logs]
    bodies += [
        "\r\n".join([header, *malformed_lines, "1;0.6;;0.7;0.8", "4;1;1;1;1;", ""]),
        "1;1;1;1;1",
        "",
        None,
    ]
    return [("history", body) for body in bodies]


def _build_listing_payloads() -> list:
    link = "www.homes.example/homedetails/1/"
    lines = [
        "Address,Building,Price,Beds,Bathrooms,Sqrft,href",
        f'"1 Elm St, Chicago, IL",NA,007,3,2.5,900,{link}',
    ]
    lines += [
        "too,short",
        "",
        '"""The Lofts"" 2 CAPTAIN St", House ,n/a,,"",1,',
        "a,b,c,d,e,f,g,h",
        ",,,,,,",
    ]
    lines += [f'"two\nlines",Condo,{"9" * 20},1,1,6" wide,x']
    reordered_column_lines = ["href,index,Sqrft,Bathrooms,Beds,Price,Building,Address"]
    reordered_column_lines += [
        f'{link},1,900,2.5,3,007,NA,"1 Elm St, Chicago, IL"',
        "",
        "",
    ]
    bodies = [
        "\n".join(lines),
        "\r\n".join(reordered_column_lines),
        'address,"Price"\n2 CAPTAIN St,-5\n',
        "Address",
        "",
        None,
    ]
    return [("listings", body) for body in bodies]


def landed_files() -> list:
    files = (
        _build_game_setup_payloads()
        + _build_feed_payloads()
        + _build_history_payloads()
        + _build_listing_payloads()
    )
    return [
        (file_id, folder, f"{folder}_{file_id}.txt", body)
        for file_id, (folder, body) in enumerate(files, 1)
    ]


EDGE_CASE_TABLES = (
    income_areas,
    businesses,
    reviews,
    questions,
    word_vector_lines,
    listing_pages,
    geocodes,
    scan_labels,
    scan_files,
    game_steps,
    model_outputs,
    landed_files,
)
