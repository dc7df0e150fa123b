SELECT * FROM $activity
