-- The e-mail address without surrounding spaces and in lower case, or null.
nullif(translate(trim(user_email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '')
