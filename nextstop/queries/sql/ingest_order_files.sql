SELECT * FROM loaded_orders
