"""Credentials in places the forest was not trained on; all of them are made up for the test."""

import random

from vintage_ledger.llm.secrets import find_secrets


def test_places_that_were_not_trained_on(texts):
    draw = random.Random(4)

    def some(letters: str, n: int) -> str:
        return "".join(draw.choice(letters) for _ in range(n))

    digest, alphabet = "0123456789abcdef", "ABCDEFGHJKMNPQRSTUVWXYZabcdefghijkmnpqrstuvwxyz23456789"
    secret, plain = [], []
    for _ in range(10):
        secret += ['login(password = "correcthorsebatterystaple")', "db_password=hunter2",
                   f"post to https://hooks.chat.example/services/T0{some('123', 6)}/B01/{some(alphabet, 24)} when done",
                   f"STRIPE_SECRET: {some(alphabet, 30)}", f"the access token is {some(digest, 40)}, do not share",
                   f"amqp://worker:{some(alphabet, 20)}@queue.example.org/jobs"]
        plain += [f"the key is verified by {some(digest, 64)}", f"key file sha256 {some(digest, 64)}",
                  f"reverted revision {some(digest, 40)} again", "Enter a password: anything goes",
                  f"https://news.example/sports/2023/final-match-report-{some('123456789', 5)}",
                  "token = request.headers", f"uuid {some(digest, 8)}-{some(digest, 4)}-{some(digest, 12)}"]
    rows = [(i, t) for i, t in enumerate(secret)] + [(1000 + i, t) for i, t in enumerate(plain)]
    found = {r.doc_id for r in find_secrets(texts(rows)).collect()}
    caught, wrong = sum(i < 1000 for i in found), sum(i >= 1000 for i in found)
    assert caught / len(secret) >= 0.9 and caught / (caught + wrong) >= 0.9
