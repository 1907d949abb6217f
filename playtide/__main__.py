from playtide.cli import main

main()
