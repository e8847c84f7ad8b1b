SELECT * FROM loaded_couriers
