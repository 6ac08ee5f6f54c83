SELECT * FROM $many_no_pin
