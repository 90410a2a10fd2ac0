SELECT month, currency, rate FROM rates
