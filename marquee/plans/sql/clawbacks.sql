SELECT * FROM payments WHERE payment_owed < -1e-6
