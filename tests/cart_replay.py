"""Row-by-row replay of the cart procedures, used only to check the Spark fold.

Events are applied one at a time in (event_ts, event_id) order, exactly as
single-row cart procedures would run them.
"""

from __future__ import annotations


def resolve(ref, products):
    if ref is None:
        return None
    lr = ref.lower()
    for tier in (1, 2, 3):
        hits = []
        for pid, name, _ in products:
            ln = name.lower() if name is not None else None
            if tier == 1 and pid is not None and pid.lower() == lr:
                hits.append((name, pid))
            elif tier == 2 and ln is not None and ln == lr:
                hits.append((name, pid))
            elif tier == 3 and ln is not None and lr in ln:
                hits.append((name, pid))
        if hits:
            return min(hits)[1]
    return None


def replay(events, products):
    """events: dicts with cart_events columns; products: (product_id, name, current_price) tuples."""
    price = {pid: p for pid, _, p in products}
    seen, evs = set(), []
    for e in events:
        if e["event_id"] in seen:
            continue
        seen.add(e["event_id"])
        evs.append(e)
    evs.sort(key=lambda e: (e["event_ts"], e["event_id"]))
    carts, items, rejects, orders = {}, {}, [], {}
    cart_order = []

    def reject(e, reason):
        rejects.append((e["event_id"], e["op"], e["session_id"], e["customer_id"], reason))

    for e in evs:
        op = e["op"]
        if op == "create":
            sid = e["session_id"]
            if sid is not None and sid not in carts:
                carts[sid] = {"customer_id": e["customer_id"], "status": "active", "created": len(cart_order),
                              "items": {}}
                cart_order.append(sid)
            continue
        if op not in ("add_item", "update_quantity", "remove_item", "checkout"):
            continue
        sid = e["session_id"]
        if sid is None:
            cands = [s for s in cart_order if carts[s]["customer_id"] == e["customer_id"]
                     and e["customer_id"] is not None and carts[s]["status"] == "active"]
            cart = carts[cands[-1]] if cands else None
            sid = cands[-1] if cands else None
        else:
            cart = carts.get(sid)
        if cart is not None and cart["status"] == "completed":
            reject(e, "after_checkout")
            continue
        if cart is None:
            reject(e, "session_not_found")
            continue
        if op == "add_item":
            pid = resolve(e["product_ref"], products)
            if pid is None:
                reject(e, "product_not_found")
                continue
            unit = int((price[pid] * 100).quantize(1, rounding="ROUND_HALF_UP"))
            key = e["item_id"] if e["item_id"] is not None else ("event", e["event_id"])
            cart["items"][key] = [pid, e["variant_id"], e["quantity"], unit]
            items[e["item_id"]] = sid
        elif op in ("update_quantity", "remove_item"):
            if e["item_id"] not in cart["items"]:
                reject(e, "item_not_found")
                continue
            if op == "remove_item":
                del cart["items"][e["item_id"]]
            else:
                cart["items"][e["item_id"]][2] = e["quantity"]
        else:
            cart["status"] = "completed"
            orders[sid] = (e["event_ts"], e["idempotency_key"])
    out_carts = {}
    for sid, c in carts.items():
        sub = sum(q * u for _, _, q, u in c["items"].values() if q is not None and u is not None)
        units = sum(q for _, _, q, _ in c["items"].values() if q is not None)
        out_carts[sid] = (sid, c["customer_id"], c["status"], len(c["items"]), units, sub, sub)
    out_items = {}
    for sid, c in carts.items():
        for iid, (pid, vid, q, u) in c["items"].items():
            iid = iid if isinstance(iid, str) else None
            out_items[(sid, iid, pid, vid, q)] = (sid, iid, pid, vid, q, u, None if q is None or u is None else u * q)
    return out_carts, out_items, rejects, orders
