-- Each payment once for each of the two sliding windows that it lies in.
SELECT *, unnest([(n - 1) // 10 - 1, (n - 1) // 10]) AS window_no
FROM $numbered_payments
