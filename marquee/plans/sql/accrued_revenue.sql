SELECT * FROM accrued
