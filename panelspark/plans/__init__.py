"""The named jobs, each a function of (spark, data_dir, ...) returning a DataFrame.

deliveries   current tables from the delivery feeds, quarantines and feed audits
postings     monthly panels, changes around the event, treatment rows, rebasing
series       statistical series and quotes: parsing, alignment, fits, calibration
occupations  employment weights, harmonised scores, sector labels
exposure     sector exposure scores, pc1 and their statistics
models       fixed-effects models, event study, triple difference
cohorts      exposure halves, group indices, like-for-like and change-vs-exposure
dates        the event, reference month and windows the jobs use
"""
