-- Each case once under every flag that the master holds for it.
SELECT case_number, analog_digital FROM cases GROUP BY ALL
