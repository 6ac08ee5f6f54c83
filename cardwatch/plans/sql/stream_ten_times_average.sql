SELECT * FROM $ten_times_average
