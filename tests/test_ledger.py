"""Every return is either in the ledger or set aside."""

from __future__ import annotations

from omnisales.operators.ledger import net_sales_ledger
from omnisales.sources.raw import RawTables


def test_no_return_is_lost_and_refunds_change_no_sale(spark, odd_dir):
    t = RawTables(spark, odd_dir)
    ledger, unmatched = net_sales_ledger(t.online_orders, t.pos_transactions, t.order_items, t.order_returns)
    booked = {r.entry_id for r in ledger.where("entry_type = 'return'").collect()}
    aside = {str(r.return_id) for r in unmatched.collect()}
    assert booked and aside and not booked & aside
    assert booked | aside == {str(r.return_id) for r in t.order_returns.select("return_id").distinct().collect()}

    refunded = t.online_orders.replace("completed", "refunded", "status")
    after, _ = net_sales_ledger(refunded, t.pos_transactions, t.order_items, t.order_returns)
    sales = [x.where("entry_type = 'sale'") for x in (ledger, after)]
    assert sales[0].exceptAll(sales[1]).isEmpty() and sales[1].exceptAll(sales[0]).isEmpty()
