SELECT * FROM $all_alarms
