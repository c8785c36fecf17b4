"""Generate a small transit network that covers the jobs' boundary conditions.

All data is synthetic, including the deliberately corrupted messages. Values are sampled from short
lists so that ties and duplicates are common.
"""

import json
from random import Random

from tests.builders import (
    at,
    body,
    format_clock_time,
    to_compact_json,
    make_delay_fields,
    departure,
    message,
    make_ping_fields,
    response,
)

NAMES = (
    "Velmórka",
    "Velmórka",
    "velmórka",
    'The "Dock"\\Gate',
    "Quay ",
    "",
    "～",
    "🚋",
)
SLOTS = (
    "5/1",
    "33/4",
    "33/04",
    "99/1",
    "100/1",
    "101/1",
    "147/1",
    "147/1",
    "147/1",
    "520/2",
)

# Stops are clustered mid-ocean, around (0, 0), across the antimeridian, and at a pole.
CENTER_COORDS = (
    (44.2, -36.4),
    (44.2, -36.4),
    (0.0, 0.0),
    (-16.5, 180.0),
    (89.996, 10.0),
)
COORD_OFFSETS_DEG = (0, 0, 0, 0, 0, 0, 2.4e-5, -4.9e-5, 5e-5, -9.9e-5, 1.9e-4, 7e-4)
GAPS_S = (0, 1, 30, 30, 60, 61, 120, 121, 180, 181, 300, 301, 600, 601, 900, 901)
DELAYS_S = (
    -5,
    0,
    10,
    20,
    30,
    40,
    60,
    120,
    121,
    180,
    181,
    299,
    300,
    9999,
    10000,
    2**40,
    None,
)
INVALID_CLOCK_TIMES = (
    "7:15:00",
    "07:60:00",
    "07:15",
    " 07:15:00",
    "07:15:00\n",
    "",
    "०७:15:00",
)
INVALID_TIMESTAMPS = (
    "2023-02-29{}07:00:00",
    "2024-02-29{}24:00:00",
    "2024-2-29{}07:00:00",
    "yesterday",
)
INVALID_JSON = (
    None,
    "",
    "null",
    "[]",
    "17",
    '"text"',
    "<html>",
    '{"Lat":1',
    "{} {}",
    "{'line':5}",
)


def generate_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    timetable = _generate_timetable(rng)
    departures = [row for row in timetable if row[4] not in INVALID_CLOCK_TIMES]
    stored = _delays(rng, departures, range(-12, -3))
    published = _delays(rng, departures, (-2, -1))
    texts = ("a b  a", " a", "A\tb\nc ", "", None, "é é", "a b  a")
    return {
        "timetable": timetable,
        "ping_messages": _generate_pings(rng, departures),
        "delay_docs": [(f"{index:x}", *fields) for index, fields in enumerate(stored)],
        "delay_messages": _generate_delay_messages(rng, published + stored[::7]),
        "documents": list(enumerate(texts)),
        **_generate_responses(
            rng, next(row[2:4] for row in departures if row[5] == "147/1")
        ),
    }


def _maybe_replace(rng: Random, default, *alternatives):
    return rng.choice(alternatives) if rng.random() < 0.06 else default


def _generate_timetable(rng: Random) -> list[tuple]:
    stops = []
    for group in range(30):
        lat, lon = CENTER_COORDS[group // 6]
        lat += rng.uniform(-4e-3, 4e-3)
        lon = (lon + rng.uniform(-4e-3, 4e-3) + 180) % 360 - 180
        for post, name in (("01", rng.choice(NAMES)), ("02", f"Stop {group}")):
            position = round(lat - rng.choice((0, 6e-5, 3e-4)), 6), round(lon, 6)
            stops.append(
                (
                    _maybe_replace(rng, f"{1001 + group}/{post}", f"x{group}"),
                    position,
                    name,
                )
            )
    rows = []
    for index, slot in enumerate(SLOTS):
        route = stops[5 * index : 5 * index + 9] if slot != SLOTS[-1] else stops[-6:]
        for departure_s in (60, 25800, 85500):
            for _ in range(14):
                departure_s += rng.choice(GAPS_S)
                stop_id, position, name = rng.choice(route)
                position = _maybe_replace(
                    rng, position, (91.0, 0.0), (position[0] + 3e-5, position[1])
                )
                clock_time = _maybe_replace(
                    rng,
                    format_clock_time(departure_s),
                    "99:59:59",
                    *INVALID_CLOCK_TIMES,
                )
                row = departure(
                    clock_time,
                    slot,
                    stop_id,
                    position,
                    _maybe_replace(rng, name, *NAMES),
                )
                rows += [row] * _maybe_replace(rng, 1, 2, 3)
    return rows


def _generate_pings(rng: Random, departures: list[tuple]) -> list[tuple]:
    pings = []
    for line, _, lat, lon, clock_time, slot, _ in departures:
        offset_s = rng.choice((-1, 0, 1)) * rng.choice(GAPS_S)
        seconds = (at(clock_time) - at(0)).total_seconds() % (2 * 86400) + offset_s
        days = _maybe_replace(rng, 0, -1, -20000)
        congestion_offset = _maybe_replace(rng, 0, -2e-3, -2.4e-3, -2.8e-3)
        for _ in range(12 if congestion_offset else rng.randrange(6)):
            seconds += 5 if congestion_offset else rng.choice(GAPS_S[:8])
            position = lat + congestion_offset + rng.choice(
                COORD_OFFSETS_DEG
            ), lon + rng.choice(COORD_OFFSETS_DEG)
            position = _maybe_replace(
                rng, position, (0, 0), (0.0, 5), (95.5, 0.1), (1.5, -180.5)
            )
            fleet_no = _maybe_replace(rng, f"7{slot}", "7147/1", "", None)
            value = _generate_ping_payload(
                rng, make_ping_fields(at(seconds, days), position, fleet_no)
            )
            topic = _maybe_replace(
                rng, "bus" if line >= 100 else "tram", "bus", "tram", "ferry"
            )
            key = _maybe_replace(rng, slot, None, "", f"{slot} ", "147/1")
            latency_s = _maybe_replace(
                rng, 2.5, 0, -60, -60.5, 900, 40000, 86400, 86400.5
            )
            pings += [(topic, key, value, at(seconds + latency_s))] * _maybe_replace(
                rng, 1, 2, 9
            )
    return [
        message(*row, rng.randrange(2)) for row in sorted(pings, key=lambda row: row[3])
    ]


def _generate_ping_payload(rng: Random, fields: dict) -> str | None:
    time = fields["Time"]
    invalid_times = (template.format(" ") for template in INVALID_TIMESTAMPS)
    fields["Time"] = _maybe_replace(
        rng, time, f"{time}.999", f"{time}Z", f"{time}.", *invalid_times
    )
    return _fuzz_json(rng, fields)


def _fuzz_json(rng: Random, fields: dict) -> str | None:
    field_name = rng.choice(list(fields))
    payload = to_compact_json(fields)
    corrupted = (
        to_compact_json(
            {key: value for key, value in fields.items() if key != field_name}
        ),
        to_compact_json(
            fields
            | {field_name: rng.choice((None, "12", 12, 1.5, True, [1], {"a": 1}))}
        ),
        rng.choice((payload[:-1], payload + "x", *INVALID_JSON)),
    )
    reformatted = json.dumps(
        fields | {"Extra": {"Lat": 1, "delay": 2}}, indent=1, sort_keys=True
    )
    return _maybe_replace(rng, _maybe_replace(rng, payload, reformatted), *corrupted)


def _delays(rng: Random, departures: list[tuple], days) -> list[tuple]:
    rows = []
    for day in days:
        for line, name, _, _, clock_time, slot, stop_id in rng.sample(
            departures, len(departures) // 2
        ):
            local_ts = f"{at(clock_time, day):%Y-%m-%dT%H:%M:%S}"
            suffix = _maybe_replace(
                rng, ".000Z", "Z", ".9999999Z", "+01:00", ".5-03:30", "", "+0100"
            )
            ts_text = _maybe_replace(
                rng,
                local_ts + suffix,
                *(template.format("T") + "Z" for template in INVALID_TIMESTAMPS),
            )
            store = _maybe_replace(rng, "bus" if line >= 100 else "tram", "bus", "tram")
            fields = [slot, name, stop_id, line, ts_text, rng.choice(DELAYS_S)]
            if rng.random() < 0.1:
                fields[rng.randrange(5)] = None
            rows += [(store, *fields)] * _maybe_replace(rng, 1, 2, 5)
    return rows


def _generate_delay_messages(rng: Random, delays: list[tuple]) -> list[tuple]:
    messages = []
    for store, slot, *fields, delay in delays:
        payload = make_delay_fields(slot, *fields, _maybe_replace(rng, delay, 1, 500))
        topic = _maybe_replace(rng, f"{store}Delay", "ferryDelay")
        key = _maybe_replace(rng, slot, None)
        messages.append(message(topic, key, _fuzz_json(rng, payload)))
    return messages


def _generate_responses(
    rng: Random, position: tuple[float, float]
) -> dict[str, list[tuple]]:
    def make_response_body(records: list[dict]) -> str | None:
        def fuzz_entries(record: dict) -> list[tuple]:
            pairs = rng.sample(list(record.items()), len(record))
            with_duplicate_key = [(pairs[-1][0], "stale"), *pairs]
            with_null_value = [*pairs, (pairs[0][0], None)]
            return _maybe_replace(
                rng,
                pairs,
                [],
                pairs[1:],
                with_duplicate_key,
                with_null_value,
                [(None, "x"), *pairs],
            )

        payload = body(*map(fuzz_entries, records))
        return _maybe_replace(
            rng, payload, payload[:-1], '{"result":"false"}', rng.choice(INVALID_JSON)
        )

    def fuzz_request_params(*values: str) -> tuple:
        return _maybe_replace(rng, values, (None, *values[1:]), (*values[:-1], None))

    posts = [
        (f"{group}", post)
        for group in (*range(1001, 1011), 21001)
        for post in ("01", "02")
    ]
    lat, lon = (f"{degrees:f}" for degrees in position)
    stop_versions = [
        {
            "zespol": group,
            "slupek": post,
            "nazwa_zespolu": rng.choice(NAMES),
            "szer_geo": _maybe_replace(
                rng, lat, "null", None, "44,2", "4e1", " 44", "44.", "-0"
            ),
            "dlug_geo": _maybe_replace(rng, lon, "null", ".5", "-036.40"),
            "kierunek": _maybe_replace(rng, "North", None),
            "obowiazuje_od": rng.choice(
                ("2023-02-29", "2024-01-01 00:00:00.0", "2024-02-29x")
            ),
        }
        for group, post in rng.choices(posts, k=40)
    ]
    line_responses, departure_responses = [], []
    for post in rng.choices(posts, k=30):
        lines = rng.choices(
            ("33", "033", "147", "100", "N58", "46B", " 33", "9" * 19), k=3
        )
        line_responses.append(
            response(
                *fuzz_request_params(*post),
                make_response_body([{"linia": line} for line in lines]),
            )
        )
        for line in (*lines[1:], "5"):
            clock_times = (
                _maybe_replace(
                    rng, format_clock_time(25800 + gap), *INVALID_CLOCK_TIMES
                )
                for gap in GAPS_S[::4]
            )
            records = [
                {"brygada": _maybe_replace(rng, "1", None), "czas": clock_time}
                for clock_time in clock_times
            ]
            departure_responses.append(
                response(
                    *fuzz_request_params(*post, line),
                    make_response_body(_maybe_replace(rng, records, [])),
                )
            )
    return {
        "stop_payloads": [
            response(make_response_body(stop_versions[page::8])) for page in range(8)
        ],
        "line_payloads": line_responses,
        "departure_payloads": departure_responses,
    }
