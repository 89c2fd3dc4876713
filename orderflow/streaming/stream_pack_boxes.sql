WITH
-- with: events
packed AS (SELECT id AS placed_order_id FROM placed_order WHERE id IN (SELECT order_id FROM departures))
SELECT d.id AS delivery_id, l.id AS line_id, placed_order_id, l.item_id, l.quantity
FROM packed JOIN delivery d USING (placed_order_id) JOIN order_item l USING (placed_order_id)
