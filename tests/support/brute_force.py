"""Record-at-a-time reference implementation of movie and rating pairing."""

from collections.abc import Iterable
from datetime import timedelta

from reelgate.schemas import MOVIE


def position(record: dict) -> tuple:
    return (
        record.get("topic") or record["side"],
        record["partition_no"],
        record["log_offset"],
    )


def distinct(records: Iterable[dict]) -> list[dict]:
    return list({position(record): record for record in records}.values())


def simulate_pairing(
    records: Iterable[dict], clock: str = "arrived_at", limit: timedelta | None = None
) -> tuple[list, list]:
    """Return each keyed record with its ``effect`` and prior pending record (``met``), and the records still pending."""
    pending_by_key, outcomes = {}, []
    for record in sorted(
        distinct(records), key=lambda record: (record[clock], *position(record))
    ):
        key = record["movie_key"]
        if key is None:
            continue
        pending = pending_by_key.pop(key, None)
        if pending and limit is not None and record[clock] - pending[clock] > limit:
            pending = None
        pending_side = (
            "nothing"
            if pending is None
            else "own" if pending["side"] == record["side"] else "other"
        )
        if record["title" if record["side"] == MOVIE else "score"] is None:
            transitions = {
                "nothing": ("no_effect", None),
                "own": ("cancels", None),
                "other": ("rejected", pending),
            }
        else:
            transitions = {
                "nothing": ("waits", record),
                "own": ("replaces", record),
                "other": ("completes", None),
            }
        effect, next_pending = transitions[pending_side]
        if next_pending:
            pending_by_key[key] = next_pending
        outcomes.append({**record, "effect": effect, "met": pending})
    return outcomes, list(pending_by_key.values())


def published(records: Iterable[dict], threshold: int = 50, **options) -> list[dict]:
    """Return, in order, the records that complete a pair scoring above the threshold, with its title and rating."""
    results = []
    for outcome in simulate_pairing(records, **options)[0]:
        if outcome["effect"] == "completes":
            movie, rating = (
                (outcome, outcome["met"])
                if outcome["side"] == MOVIE
                else (outcome["met"], outcome)
            )
            if rating["score"] > threshold:
                results.append(
                    {**outcome, "title": movie["title"], "rating": rating["score"]}
                )
    return results
