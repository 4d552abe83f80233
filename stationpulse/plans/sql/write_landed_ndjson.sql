-- Reference result of write_landed_ndjson, in DuckDB SQL over the input tables.
SELECT station_id, temperature, humidity, "timestamp", latitude, longitude FROM readings
