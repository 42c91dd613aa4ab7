"""Watch-next answers carry whatever phrases their suggestions share with the requested talk."""

from lectern.operators.recommend import answer_requests


def test_answers_carry_shared_phrases(spark):
    stored = spark.createDataFrame([("1", "One", "u1", ["space"], ["2"]), ("2", "Two", "u2", ["space"], [])],
                                   "_id string, title string, url string, tags array<string>, WatchNext_id array<string>")
    suggestions = spark.createDataFrame([("1", "2", "Two", "u2", "link", ["red dust"])],
                                        "source_id string, _id string, title string, url string, via string, common_phrases array<string>")
    requests = spark.createDataFrame([(1, "1"), (1, "1"), (2, "2"), (3, "9"), (4, None), (5, "")], "request_id long, id string").selectExpr(
        "request_id", "timestamp '2024-01-01' AS ts", "id")
    answers = answer_requests(requests, stored, suggestions)
    got = {r.request_id: (r.status, [tuple(s) for s in r.suggestions]) for r in answers.collect()}
    assert answers.count() == 5
    assert got == {1: ("ok", [("2", "Two", "u2", ["red dust"])]), 2: ("ok", []), 3: ("not_found", []), 4: ("invalid", []), 5: ("invalid", [])}
