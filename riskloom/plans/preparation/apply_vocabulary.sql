SELECT * EXCLUDE origin FROM {{result coded_applications}} WHERE origin = 'test'
