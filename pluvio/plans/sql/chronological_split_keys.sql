SELECT station_code, Datetime, split FROM $keys_input
