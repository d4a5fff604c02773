"""Order batch jobs: validated alone against SQL, replayed against a sequential fold."""

import pytest
from pyspark.sql import functions as F

from kirana.plans import batch_jobs
from kirana.plans.sql import reference_sql
from kirana.session import work_dir

from .compare import assert_same_rows, duck, rows_of_duck, rows_of_spark


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_apply_alone_matches_reference(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = rows_of_spark(batch_jobs.order_batch_apply(spark, data_dir))
    want = rows_of_duck(duck(data_dir), reference_sql("order_batch_apply"))
    assert_same_rows(got, want, f"order_batch_apply on {which}")


def sequential_replay(data_dir):
    """Apply the batches one at a time in arrival order, in plain Python."""
    con = duck(data_dir)
    buyers = {r[0] for r in con.execute("SELECT customer_id FROM buyers").fetchall()}
    stock = dict(con.execute("SELECT product_id, stock_qty FROM products").fetchall())
    order_ids = {r[0] for r in con.execute("SELECT order_id FROM order_headers").fetchall()}
    item_ids = {r[0] for r in con.execute("SELECT item_id FROM order_lines").fetchall()}
    rows = con.execute("""
        SELECT batch_id, order_id, arg_min(customer_id, received_at), arg_min(total_amount, received_at),
               arg_min(lines, received_at), MIN(received_at),
               COALESCE(arg_min({'s': status}, received_at).s, 'Pending')
        FROM order_batches GROUP BY batch_id, order_id""").fetchall()
    batches = {}
    for batch_id, order_id, customer_id, total, lines, received, status in rows:
        entry = batches.setdefault(batch_id, {"start": received, "orders": []})
        entry["start"] = min(entry["start"], received)
        entry["orders"].append((order_id, customer_id, total, lines, status))
    before = dict(stock)
    decisions = {}
    for batch_id in sorted(batches, key=lambda k: (batches[k]["start"], k)):
        orders = batches[batch_id]["orders"]
        items = [line for o in orders for line in o[3]]
        units = {}
        for line in items:
            units[line["product_id"]] = units.get(line["product_id"], 0) + (line["quantity"] or 0)
        ok = all(o[1] in buyers and o[0] not in order_ids and o[2] is not None and o[2] >= 0
                 and o[4] in ("Pending", "Shipped", "Delivered", "Cancelled") for o in orders)
        ok = ok and len({line["item_id"] for line in items}) == len(items)
        for line in items:
            discount = 0 if line["discount_pct"] is None else line["discount_pct"]
            ok = ok and line["product_id"] in stock and line["item_id"] not in item_ids
            ok = ok and line["quantity"] is not None and line["quantity"] > 0
            ok = ok and line["unit_price"] is not None and line["unit_price"] > 0
            ok = ok and 0 <= discount <= 100
        ok = ok and all(p in stock and stock[p] is not None and stock[p] - u >= 0
                        for p, u in units.items())
        decisions[batch_id] = ok
        if ok:
            for p, u in units.items():
                stock[p] -= u
            order_ids.update(o[0] for o in orders)
            item_ids.update(line["item_id"] for line in items)
    changed = sorted((p, before[p], before[p] - stock[p], stock[p])
                     for p in stock if stock[p] != before[p])
    return decisions, changed


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_replay_matches_sequential_fold(spark, request, which):
    data_dir = request.getfixturevalue(which)
    want_decisions, want_changes = sequential_replay(data_dir)
    out = work_dir(spark, "test-replay")
    decisions, items, _ = batch_jobs.replay_batches(spark, data_dir, out)
    got = {r["batch_id"]: r["accepted"] for r in decisions.collect()}
    assert got == want_decisions
    got_changes = sorted(tuple(r) for r in batch_jobs.order_batch_replay(spark, data_dir).collect())
    assert got_changes == want_changes
    for _, _, _, after in got_changes:
        assert after >= 0


def made_up_store(spark, tmp_path):
    """Made-up store where later batches see stock and ids left by earlier ones."""
    import datetime as dt
    from decimal import Decimal as D
    d = str(tmp_path)
    spark.createDataFrame([(1, "Ann", "Lee", "a@x", "C", "S", dt.date(2024, 1, 1), True)],
                          "customer_id long, first_name string, last_name string, email string, "
                          "city string, state string, join_date date, is_premium boolean"
                          ).write.parquet(f"{d}/buyers.parquet")
    spark.createDataFrame([(10, "Tee", "Clothing", "B", D("100.00"), 5),
                           (11, "Cap", "Clothing", "B", D("50.00"), 1)],
                          "product_id long, product_name string, category string, brand string, "
                          "unit_price decimal(10,2), stock_qty int").write.parquet(f"{d}/products.parquet")
    spark.createDataFrame([(100, 1, dt.date(2024, 1, 2), "Pending", D("1.00"))],
                          "order_id long, customer_id long, order_date date, status string, "
                          "total_amount decimal(12,2)").write.parquet(f"{d}/order_headers.parquet")
    spark.createDataFrame([(1000, 100, 10, 1, D("100.00"), D("0.00"))],
                          "item_id long, order_id long, product_id long, quantity int, "
                          "unit_price decimal(10,2), discount_pct decimal(5,2)"
                          ).write.parquet(f"{d}/order_lines.parquet")

    def batch(batch_id, hour, order_id, lines):
        return (batch_id, dt.datetime(2024, 12, 1, hour), order_id, 1, None, None, D("10.00"),
                [(item, prod, qty, D("100.00"), None) for item, prod, qty in lines])

    rows = [
        batch(1, 1, 201, [(2001, 10, 3)]),            # takes 3 of 5
        batch(2, 2, 202, [(2002, 10, 3)]),            # only 2 left: rejected
        batch(3, 3, 203, [(2003, 10, 2), (2004, 11, 1)]),  # fits exactly
        batch(4, 4, 201, [(2005, 11, 1)]),            # order id taken by batch 1
        batch(5, 5, 202, [(2006, 10, 1)]),            # id of rejected batch 2 is free, but no stock
        batch(6, 6, 206, [(2002, 11, 1)]),            # item id of rejected batch 2 is free, cap sold out
        batch(1, 9, 201, [(2001, 10, 3)]),            # repeat delivery of batch 1
    ]
    spark.createDataFrame(rows, "batch_id long, received_at timestamp, order_id long, customer_id long, "
                                "order_date date, status string, total_amount decimal(12,2), "
                                "lines array<struct<item_id:long,product_id:long,quantity:int,"
                                "unit_price:decimal(10,2),discount_pct:decimal(5,2)>>"
                          ).write.parquet(f"{d}/order_batches.parquet")
    return d


def test_batches_compete_for_stock_and_ids(spark, tmp_path):
    d = made_up_store(spark, tmp_path)
    decisions, _, store = batch_jobs.replay_batches(spark, d, f"{d}/out")
    got = {r["batch_id"]: r["accepted"] for r in decisions.collect()}
    assert got == {1: True, 2: False, 3: True, 4: False, 5: False, 6: False}
    stock = {r["product_id"]: r["stock_qty"] for r in store["products"].collect()}
    assert stock == {10: 0, 11: 0}
    assert store["order_headers"].count() == 3 and store["order_lines"].count() == 4
    want, _ = sequential_replay(d)
    assert got == want
    # the store right after batch 3: batches 1 and 3 applied, 2 rejected
    from kirana.operators.batches import store_after
    orders = spark.read.parquet(f"{d}/out/incoming/orders")
    items = spark.read.parquet(f"{d}/out/incoming/items")
    o, l, p = store_after(decisions, orders, items,
                          spark.read.parquet(f"{d}/order_headers.parquet"),
                          spark.read.parquet(f"{d}/order_lines.parquet"),
                          spark.read.parquet(f"{d}/products.parquet"), 3)
    assert sorted(r[0] for r in o.select("order_id").collect()) == [100, 201, 203]
    assert dict(p.select("product_id", "stock_qty").collect()) == {10: 0, 11: 0}
    o, _, p = store_after(decisions, orders, items,
                          spark.read.parquet(f"{d}/order_headers.parquet"),
                          spark.read.parquet(f"{d}/order_lines.parquet"),
                          spark.read.parquet(f"{d}/products.parquet"), 1)
    assert dict(p.select("product_id", "stock_qty").collect()) == {10: 2, 11: 1}


def test_rules_on_status_and_repeated_items(spark, tmp_path):
    """Made-up batches that only break a rule within themselves."""
    d = made_up_store(spark, tmp_path)
    rows = spark.read.parquet(f"{d}/order_batches.parquet").where("batch_id = 1").limit(1)
    wrong = rows.selectExpr("50L batch_id", "received_at", "500L order_id", "customer_id", "order_date", "'Lost' status",
                            "total_amount", "transform(lines, x -> named_struct('item_id', 5000L, 'product_id', x.product_id, "
                            "'quantity', 1, 'unit_price', x.unit_price, 'discount_pct', x.discount_pct)) lines")
    twice = wrong.selectExpr("51L batch_id", "received_at", "501L order_id", "customer_id", "order_date", "'Shipped' status",
                             "total_amount", "concat(lines, lines) lines")
    fine = wrong.selectExpr("52L batch_id", "received_at", "502L order_id", "customer_id", "order_date", "'Shipped' status",
                            "total_amount", "lines")
    from kirana.operators import batches as b
    orders = b.batch_orders(wrong.unionAll(twice).unionAll(fine))
    tables = [spark.read.parquet(f"{d}/{name}.parquet") for name in ("buyers", "products", "order_headers", "order_lines")]
    decisions, violations = b.decide_alone(orders, b.batch_items(orders), *tables)
    assert {r.batch_id: r.accepted for r in decisions.collect()} == {50: False, 51: False, 52: True}
    assert sorted(map(tuple, violations.collect())) == [(50, "status", 500), (51, "item_id_repeated", 5000)]


@pytest.mark.parametrize("stop_after", [0, 1, None])
def test_resumed_replay_decides_batches_that_came_since(spark, tmp_path, monkeypatch, stop_after):
    from kirana.operators import batches as b
    d = made_up_store(spark, tmp_path)
    every = spark.read.parquet(f"{d}/order_batches.parquet")
    out, real = f"{d}/out", b._save_round

    def replay(rows, fail_after=None):
        def save(state, work, rnd):
            saved = real(state, work, rnd)
            if rnd == fail_after:
                raise RuntimeError("stopped after a round")
            return saved
        monkeypatch.setattr(b, "_save_round", save)
        monkeypatch.setattr(batch_jobs.t, "order_batches", lambda *_: rows)
        return batch_jobs.replay_batches(spark, d, out)

    first = every.where("batch_id <= 3")
    if stop_after is None:
        replay(first)
    else:
        with pytest.raises(RuntimeError):
            replay(first, stop_after)
    decisions, _, store = replay(every)
    want, _ = sequential_replay(d)
    assert {r["batch_id"]: r["accepted"] for r in decisions.collect()} == want
    assert dict(store["products"].select("product_id", "stock_qty").collect()) == {10: 0, 11: 0}


def test_replay_of_changed_batches_equals_a_fresh_one(spark, tmp_path, monkeypatch):
    d = made_up_store(spark, tmp_path)
    every = spark.read.parquet(f"{d}/order_batches.parquet")
    earlier = F.col("received_at") - F.expr("interval 400 days")
    versions = [every, every.withColumn("status", F.lit("Lost")), every, every.where("batch_id != 1"),
                every.withColumn("received_at", F.when(F.col("batch_id") == 3, earlier).otherwise(F.col("received_at")))]
    outcomes = []
    for k, rows in enumerate(versions):
        monkeypatch.setattr(batch_jobs.t, "order_batches", lambda *_, rows=rows: rows)
        again, fresh = ({r.batch_id: r.accepted for r in batch_jobs.replay_batches(spark, d, f"{d}/{out}")[0].collect()}
                        for out in ("again", f"fresh{k}"))
        assert again == fresh
        outcomes.append(again)
    assert any(outcomes[0].values()) and not any(outcomes[1].values()) and outcomes[2] == outcomes[0]


def test_unreadable_state_is_not_an_empty_one(spark, tmp_path):
    from kirana.sources.tables import read_if_there
    assert read_if_there(spark, str(tmp_path / "none")) is None
    (tmp_path / "bad").mkdir()
    (tmp_path / "bad" / "part-0.parquet").write_bytes(b"not parquet at all")
    with pytest.raises(Exception):
        read_if_there(spark, str(tmp_path / "bad")).collect()


def test_flush_that_stopped_leaves_later_arrivals_to_the_stream(spark, tmp_path):
    from kirana.streaming.order_batches import BatchStreamState
    d = made_up_store(spark, tmp_path)
    rows = spark.read.parquet(f"{d}/order_batches.parquet")
    state = BatchStreamState(spark, f"{d}/state", *[spark.read.parquet(f"{d}/{name}.parquet") for name in (
        "buyers", "products", "order_headers", "order_lines")])
    state.step(rows.where("batch_id <= 3"), 0)
    real = state._carry_totals

    def stop(*_):
        raise RuntimeError("stopped before the commit")
    state._carry_totals = stop
    with pytest.raises(RuntimeError):
        state.flush()
    state._carry_totals = real
    state.step(rows.where("batch_id > 3"), 1)
    state.flush()
    want, _ = sequential_replay(d)
    assert {r["batch_id"]: r["accepted"] for r in state.decisions().collect()} == want


def test_batch_stream_state_survives_a_failed_step(spark, tmp_path):
    """A step that dies half way is redone by the restarted stream, once."""
    from kirana.streaming.order_batches import BatchStreamState
    d = made_up_store(spark, tmp_path)
    rows = spark.read.parquet(f"{d}/order_batches.parquet")
    state = BatchStreamState(spark, f"{d}/state", spark.read.parquet(f"{d}/buyers.parquet"),
                             spark.read.parquet(f"{d}/products.parquet"),
                             spark.read.parquet(f"{d}/order_headers.parquet"),
                             spark.read.parquet(f"{d}/order_lines.parquet"))
    early = rows.where("batch_id <= 3")
    late = rows.where("batch_id > 3")
    state.step(early, 0, final=True)

    def broken(*args, **kwargs):
        raise RuntimeError("stopped half way")
    real = state._decide
    state._decide = broken
    with pytest.raises(RuntimeError):
        state.step(late, 1, final=True)
    state._decide = real
    state.step(late, 1, final=True)
    state.step(late, 1, final=True)  # a replayed epoch is skipped
    state.flush()
    got = {r["batch_id"]: r["accepted"] for r in state.decisions().collect()}
    want, _ = sequential_replay(d)
    assert got == want


def test_rounds_leave_out_what_no_batches_compete_for(spark, tmp_path):
    """Made-up batches: product 1 has enough for all, product 2 hasn't, and two batches bring order 7."""
    import datetime as dt
    from kirana.operators import batches as b
    orders = spark.createDataFrame([(k, dt.datetime(2024, 12, k), o) for k, o in ((1, 7), (2, 8), (3, 7), (4, 9))],
                                   "batch_id long, batch_start timestamp, order_id long")
    items = spark.createDataFrame([(1, 11, 1, 3), (2, 12, 1, 4), (2, 13, 2, 3), (3, None, 1, 1), (4, None, 2, 3)],
                                  "batch_id long, item_id long, product_id long, quantity int")
    stock = spark.createDataFrame([(1, 8), (2, 5)], "product_id long, stock_qty int")
    live = orders.select("batch_id", "batch_start")
    assert sorted((r.batch_id, r.product_id, r.units) for r in b._contested_usage(items, stock, live).collect()) == [
        (2, 2, 3), (4, 2, 3)]
    assert sorted((r.batch_id, r.kind, r.id) for r in b._contested_ids(orders, items, live).collect()) == [
        (1, "order", 7), (3, "item", None), (3, "order", 7), (4, "item", None)]
    replay = b.decide_in_order(orders, items, orders.where("false"), stock, str(tmp_path))
    assert {r.batch_id: r.accepted for r in replay.decisions.collect()} == {1: True, 2: True, 3: False, 4: False}


def test_running_totals_take_no_more_tasks_than_their_rows_need(spark):
    from kirana.operators.running import running_totals
    ranged = running_totals(spark.range(100).withColumn("k", F.lit(1)), ["k"], ["id"], {"before": F.lit(1)})
    assert all(r.id == r.before for r in ranged.collect())
    assert ranged.rdd.getNumPartitions() == 1
