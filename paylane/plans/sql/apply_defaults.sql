-- Every payment with the model defaults of its exact type filled in.
SELECT * FROM ({{_defaulted_payments}})
