-- The relations routed, period (the Silver periods), period_month, calendar and report.
{{versions}},
{{cleaned_periods}},
{{routed_periods}}
