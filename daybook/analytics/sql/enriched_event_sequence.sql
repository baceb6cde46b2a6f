{{user_steps}}
