SELECT * FROM $multi_card_distance
