SELECT * FROM last_states
