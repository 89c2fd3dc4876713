SELECT id, placed_order_id, employee_id, customer_id, note_time, note_text FROM notes
