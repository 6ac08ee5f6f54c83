SELECT * FROM $dormant_card_activity
