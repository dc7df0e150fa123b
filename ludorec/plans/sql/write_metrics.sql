SELECT trial_id,
       concat_ws(',', trial_id, rank, max_iter,
                 array_to_string([coalesce(printf('%.4f', round(x, 4)), 'NaN')
                                  FOR x IN [reg_param, alpha, accuracy, "precision", recall, fallout,
                                            sensitivity, specificity, f]], ',')) AS line
FROM model_trials JOIN $confusion_metrics USING (trial_id)
