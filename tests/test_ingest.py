"""The split of the request log into accepted commands with decoded fields and rejects."""

import json

from gigloom.sources.commands import classify_commands, decoded_accepted, rejects

# Requests made up for this test, with numbers in unusual notations and texts that look like numbers.
BODIES = {
    1: ('create_gig', r'{"title": "a \" 7.50, \\", "budget": 35.00, "client_id":-3}'),
    2: ('create_bid', '{"bid_amount": 1.50e1, "message": "' + r"12.0 \n" * 20_000 + '", "gig_id": "007"}'),
    3: ('create_gig', '{"budget": 1.0, "skills": [1, 2], "budget": 2.10}'),
    4: ('create_gig', '{"budget": 12345678901234567890.10, "title": null}'),
    5: ('create_gig', '[1, 2]'),
    6: ('create_gig', '{"budget": 1'),
    7: ('Create_Bid', '{}'),
    8: ('create_gig', None),
}


def test_numbers_keep_the_text_that_was_sent(spark):
    rows = [(seq, None, action, 1, body) for seq, (action, body) in BODIES.items()] * 2
    commands = spark.createDataFrame(rows, "seq long, ts timestamp, action string, actor_id long, body string")
    classified = classify_commands(commands)
    got = {r.seq: r.asDict() for r in decoded_accepted(classified).collect()}
    assert set(got) == {1, 2, 3, 4}
    for seq, row in got.items():
        sent = json.loads(BODIES[seq][1], parse_int=str, parse_float=str)
        for field, value in sent.items():
            if f"{field}__text" in row and not isinstance(value, list):
                assert row[f"{field}__text"] == value, (seq, field)
    assert got[1]["budget__kind"] == "number" and got[1]["budget__text"] == "35.00"
    assert got[2]["gig_id__kind"] == "string" and got[3]["skills__text"] == "[1,2]"
    assert {r.seq: r.reason for r in rejects(classified).collect()} == {
        5: "malformed", 6: "malformed", 7: "unknown_action", 8: "malformed"}
